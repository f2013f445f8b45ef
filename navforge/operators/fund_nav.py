"""Fund NAV: the latest valuation plus the calls and distributions since.

Plan shape, and why it holds at any data volume:

1. ``nav_events`` keeps cleaned CALL, DISTRIBUTION and VALUATION rows with a
   fund, a date and an amount.
2. ``collapse_same_day`` groups by fund, type and date. This is a hash
   aggregate with a map-side partial step, so a hot fund is combined before the
   shuffle. Afterwards a fund has at most three rows per calendar day.
3. Two running windows, partitioned by fund and ordered by (date, type), number
   the segments between valuations and sum the amounts inside each segment. A
   window partition is bounded by three rows per day of the fund's history, not
   by the volume of raw rows, so one busy fund cannot overload a task. The
   second window is partitioned by (fund, segment), which the first window's
   hash partitioning on fund already satisfies, so it adds a sort but no shuffle.

Same-day events of different types have no order in the source; we order
CALL, then DISTRIBUTION, then VALUATION, so a valuation closes its day.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navforge.functions.keys import surrogate_key
from navforge.functions.parsing import WHOLE
from navforge.operators.cleaning import CLEAN_FUND_LEDGER_SQL

CALL = "CALL"
DISTRIBUTION = "DISTRIBUTION"
VALUATION = "VALUATION"
COMMITMENT = "COMMITMENT"
# Event types that move fund NAV, in the order they are applied within a day.
NAV_TYPES = (CALL, DISTRIBUTION, VALUATION)

FUND = "fund_name"
TYPE = "transaction_type"
DATE = "transaction_date"
AMOUNT = "transaction_amount"
INDEX = "transaction_index"


def type_order(c: Column | str = TYPE) -> Column:
    """Position of an event type within a day: COMMITMENT -1, CALL 0, DISTRIBUTION 1, VALUATION 2."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == COMMITMENT, -1).when(col == CALL, 0).when(col == DISTRIBUTION, 1).otherwise(2)


def nav_events(clean_funds: DataFrame) -> DataFrame:
    """Cleaned events that move NAV: exact type CALL, DISTRIBUTION or VALUATION, with fund, date and amount."""
    return clean_funds.where(
        F.col(TYPE).isin(*NAV_TYPES)
        & F.col(FUND).isNotNull()
        & F.col(DATE).isNotNull()
        & F.col(AMOUNT).isNotNull()
    )


def collapse_same_day(clean_funds: DataFrame) -> DataFrame:
    """One event per fund, type and date holding the largest amount, and how many rows fell into it.

    The maximum applies to flows as well: same-day calls of 10 and 30 count as 30.
    """
    return (
        nav_events(clean_funds)
        .groupBy(FUND, TYPE, DATE)
        .agg(F.max(AMOUNT).alias(AMOUNT), F.count(F.lit(1)).alias("source_rows"))
    )


def collapse_by_latest_index(clean_funds: DataFrame) -> DataFrame:
    """One event per fund, type and date holding the amount of the highest sheet index.

    A NULL index ranks lowest; equal indexes are broken by the larger amount.
    """
    return (
        nav_events(clean_funds)
        .groupBy(FUND, TYPE, DATE)
        .agg(F.max_by(AMOUNT, F.struct(INDEX, AMOUNT)).alias(AMOUNT))
    )


def _fund_order() -> Window:
    return Window.partitionBy(FUND).orderBy(DATE, type_order())


def valuation_segments(collapsed: DataFrame) -> DataFrame:
    """Add ``segment``: the number of valuations of the fund at or before each event."""
    running = _fund_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_valuation = F.when(F.col(TYPE) == VALUATION, 1).otherwise(0)
    return collapsed.withColumn("segment", F.sum(is_valuation).over(running).cast("bigint"))


def running_nav(collapsed: DataFrame, kind: str = WHOLE) -> DataFrame:
    """Add ``nav``, of type ``kind``, to collapsed events: a valuation sets it, later flows add to it.

    Flows before a fund's first valuation add up from zero; signs are taken as
    recorded.
    """
    segmented = valuation_segments(collapsed)
    in_segment = (
        Window.partitionBy(FUND, "segment")
        .orderBy(DATE, type_order())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return segmented.withColumn("nav", F.sum(AMOUNT).over(in_segment).cast(kind))


def _as_nav_table(events_with_nav: DataFrame) -> DataFrame:
    return events_with_nav.select(
        surrogate_key(FUND, DATE).alias("surrogate_key"),
        F.col(FUND).alias("fund_name"),
        F.col(DATE).alias("date"),
        F.col("nav"),
    )


def fund_nav(clean_funds: DataFrame, duplicates: str = "max") -> DataFrame:
    """Fund NAV after every collapsed event (event grain).

    ``duplicates="max"`` keeps the largest same-day amount of a type;
    ``duplicates="latest_index"`` keeps the amount of the latest sheet row.
    Same-day events of different types give several rows with the same key.
    """
    if duplicates == "max":
        collapsed = collapse_same_day(clean_funds).drop("source_rows")
    elif duplicates == "latest_index":
        collapsed = collapse_by_latest_index(clean_funds)
    else:
        raise ValueError(f"duplicates must be 'max' or 'latest_index', not {duplicates!r}")
    return _as_nav_table(running_nav(collapsed))


def fund_nav_daily(clean_funds: DataFrame) -> DataFrame:
    """Fund NAV at the end of each day with an event: one row per fund and date.

    The day's value is the NAV after its last event in the (CALL, DISTRIBUTION,
    VALUATION) order, so on a valuation day it equals the valuation. The
    grouping reuses the windows' partitioning on fund and adds no shuffle.
    """
    return daily_nav(collapse_same_day(clean_funds).drop("source_rows"))


def daily_nav(collapsed: DataFrame, kind: str = WHOLE) -> DataFrame:
    """Day-grain NAV table from collapsed events: the NAV after each day's last event."""
    events = running_nav(collapsed, kind)
    daily = events.groupBy(FUND, DATE).agg(F.max_by("nav", type_order()).alias("nav"))
    return _as_nav_table(daily)


def fund_nav_as_of(daily: DataFrame, as_of: date) -> DataFrame:
    """Each fund's day-grain NAV on its last event date on or before ``as_of``."""
    return (
        daily.where(F.col("date") <= F.lit(as_of))
        .groupBy("fund_name")
        .agg(F.max("date").alias("nav_date"), F.max_by("nav", "date").alias("nav"))
    )


def quarter_number(d: Column) -> Column:
    """Quarters since year 0: ``year * 4 + quarter - 1``."""
    return F.year(d) * 4 + F.quarter(d) - 1


def quarter_end(q: Column) -> Column:
    """Last day of the quarter numbered ``q`` (see ``quarter_number``)."""
    return F.last_day(F.make_date(F.floor(q / 4).cast("int"), ((q % 4) * 3 + 3).cast("int"), F.lit(1)))


def fund_nav_quarterly(daily: DataFrame) -> DataFrame:
    """Quarter-end NAV per fund, carrying the last known NAV forward.

    Quarter ends run from the quarter of a fund's first day-grain date to the
    quarter of its last. Quarter-end rows are unioned with the day-grain rows
    and a running ``last(..., ignorenulls)`` over each fund picks the latest
    value on or before the quarter end. Both sides are bounded per fund by the
    calendar, so the window partitions stay small.
    """
    spans = daily.groupBy("fund_name").agg(
        quarter_number(F.min("date")).alias("q0"), quarter_number(F.max("date")).alias("q1")
    )
    quarters = spans.select(
        "fund_name", F.explode(F.sequence("q0", "q1")).alias("q")
    ).select(
        "fund_name",
        quarter_end(F.col("q")).alias("date"),
        F.lit(None).cast("date").alias("nav_date"),
        F.lit(None).cast(WHOLE).alias("nav"),
        F.lit(1).alias("is_quarter"),
    )
    days = daily.select(
        "fund_name", "date", F.col("date").alias("nav_date"), "nav", F.lit(0).alias("is_quarter")
    )
    carry = (
        Window.partitionBy("fund_name")
        .orderBy("date", "is_quarter")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        days.unionByName(quarters)
        .withColumn("last_nav_date", F.last("nav_date", ignorenulls=True).over(carry))
        .withColumn("last_nav", F.last("nav", ignorenulls=True).over(carry))
        .where(F.col("is_quarter") == 1)
        .select(
            "fund_name",
            F.col("date").alias("quarter_end"),
            F.col("last_nav_date").alias("nav_date"),
            F.col("last_nav").alias("nav"),
        )
    )


def moves(
    df: DataFrame, entity: str, value: str, threshold: float, value_type: str
) -> DataFrame:
    """Consecutive-date pairs per ``entity`` whose relative move is at least ``threshold``.

    The test ``abs(v - prev) >= threshold * abs(prev)`` is done in decimals, so a
    move of exactly the threshold is always flagged. ``change`` is a double.
    """
    by_date = Window.partitionBy(entity).orderBy("date")
    limit = F.lit(Decimal(str(threshold)))
    prev = F.col("previous_nav")
    cur = F.col(value)
    return (
        df.withColumn("previous_date", F.lag("date").over(by_date))
        .withColumn("previous_nav", F.lag(value).over(by_date))
        .where(
            prev.isNotNull()
            & (prev != 0)
            & cur.isNotNull()
            & (F.abs(cur - prev) >= limit * F.abs(prev))
        )
        .select(
            entity,
            "date",
            "previous_date",
            prev.cast(value_type).alias("previous_nav"),
            cur.cast(value_type).alias(value),
            ((cur - prev).cast("double") / F.abs(prev).cast("double")).alias("change"),
        )
    )


def fund_nav_swings(daily: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Large moves in a fund's day-grain NAV between consecutive dates.

    The window partition per fund holds one row per event day of the fund, a
    size bounded by the calendar.
    """
    return moves(daily, "fund_name", "nav", threshold, WHOLE)


def fund_flow_totals(clean_funds: DataFrame) -> DataFrame:
    """Per fund: committed, called and distributed totals, valuation count and date range."""
    kinds = (COMMITMENT, CALL, DISTRIBUTION, VALUATION)
    rows = clean_funds.where(F.col(TYPE).isin(*kinds))

    def total(kind: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col(TYPE) == kind, F.col(AMOUNT))), F.lit(0)
        ).cast(WHOLE)

    return rows.groupBy(FUND).agg(
        total(COMMITMENT).alias("commitment_total"),
        total(CALL).alias("call_total"),
        total(DISTRIBUTION).alias("distribution_total"),
        F.count_if(F.col(TYPE) == VALUATION).alias("valuations"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )


def same_day_conflicts(clean_funds: DataFrame) -> DataFrame:
    """Fund days with eligible events of more than one type, whose order the source leaves open."""
    per_type = (
        nav_events(clean_funds)
        .groupBy(FUND, DATE, TYPE)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_type.groupBy(FUND, DATE)
        .agg(
            F.count(F.lit(1)).alias("kinds"),
            F.array_join(F.array_sort(F.collect_list(TYPE)), ",").alias("types"),
            F.sum("n").alias("source_rows"),
        )
        .where(F.col("kinds") > 1)
        .select(F.col(FUND).alias("fund_name"), F.col(DATE).alias("date"), "types", "source_rows")
    )


def sign_anomalies(clean_funds: DataFrame) -> DataFrame:
    """Calls recorded as negative and distributions recorded as positive."""
    return clean_funds.where(
        ((F.col(TYPE) == CALL) & (F.col(AMOUNT) < 0))
        | ((F.col(TYPE) == DISTRIBUTION) & (F.col(AMOUNT) > 0))
    ).select(FUND, INDEX, DATE, TYPE, AMOUNT)


def valuation_gaps(clean_funds: DataFrame) -> DataFrame:
    """Quarters strictly between a fund's first and last valuation that no valuation covers.

    Quarters are numbered; each fund's covered numbers are a small set bounded
    by the calendar, so the gaps come from a sequence per fund minus an anti-join.
    """
    covered = (
        clean_funds.where(
            (F.col(TYPE) == VALUATION) & F.col(FUND).isNotNull() & F.col(DATE).isNotNull()
        )
        .select(FUND, quarter_number(F.col(DATE)).alias("q"))
        .distinct()
    )
    spans = covered.groupBy(FUND).agg(F.min("q").alias("q0"), F.max("q").alias("q1"))
    inside = spans.where(F.col("q1") - F.col("q0") > 1).select(
        FUND, F.explode(F.sequence(F.col("q0") + 1, F.col("q1") - 1)).alias("q")
    )
    return inside.join(covered, [FUND, "q"], "left_anti").select(
        F.col(FUND).alias("fund_name"), quarter_end(F.col("q")).alias("quarter_end")
    )


def fund_size_conflicts(clean_funds: DataFrame) -> DataFrame:
    """Funds whose rows carry more than one distinct fund size."""
    sizes = (
        clean_funds.where(F.col("fund_size").isNotNull())
        .groupBy(FUND, "fund_size")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        sizes.groupBy(FUND)
        .agg(
            F.count(F.lit(1)).alias("sizes"),
            F.min("fund_size").alias("min_size"),
            F.max("fund_size").alias("max_size"),
            F.sum("n").alias("rows"),
        )
        .where(F.col("sizes") > 1)
    )


def quarterly_accounts(events: DataFrame) -> DataFrame:
    """Closing NAV and the quarter's commitments, calls and distributions per fund and quarter.

    ``events`` holds one row per fund, type and date: its amount moves NAV, its ``flow`` counts as
    cash. Quarters run from a fund's first event to its last; one without events keeps the NAV
    before it. Everything after the running NAV reuses its partitioning on fund.
    """

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(TYPE) == kind, F.col("flow"))), F.lit(0)).cast(WHOLE)

    quarters = running_nav(events).groupBy(FUND, quarter_number(F.col(DATE)).alias("q")).agg(
        F.max_by("nav", F.struct(DATE, type_order())).alias("nav"),
        total(COMMITMENT).alias("commitments"),
        total(CALL).alias("calls"),
        total(DISTRIBUTION).alias("distributions"),
    )
    following = F.lead("q").over(Window.partitionBy(FUND).orderBy("q"))
    filled = quarters.withColumn("last", F.coalesce(following - 1, F.col("q"))).withColumn("at", F.explode(F.sequence("q", "last")))

    def own(flow: str) -> Column:
        return F.when(F.col("at") == F.col("q"), F.col(flow)).otherwise(0).cast(WHOLE).alias(flow)

    return filled.select(
        F.col(FUND).alias("fund_name"), quarter_end(F.col("at")).alias("quarter_end"), own("commitments"), own("calls"), own("distributions"), "nav"
    )


def nav_roll_forward(clean_funds: DataFrame) -> DataFrame:
    """Quarterly NAV bridge per fund: opening NAV + calls + distributions + valuation change = closing NAV.

    Closing NAV is the quarter-end NAV of ``fund_nav_quarterly``; opening NAV is
    the previous quarter's closing NAV (0 in a fund's first quarter). Calls and
    distributions are the collapsed events of the quarter, as fund NAV counts
    them, and the valuation change is what remains.
    """
    accounts = quarterly_accounts(collapse_same_day(clean_funds).select("*", F.col(AMOUNT).alias("flow")))
    by_quarter = Window.partitionBy("fund_name").orderBy("quarter_end")
    bridge = accounts.withColumn("opening_nav", F.coalesce(F.lag("nav").over(by_quarter), F.lit(0)).cast(WHOLE))
    change = F.col("nav") - F.col("opening_nav") - F.col("calls") - F.col("distributions")
    return bridge.select(
        "fund_name",
        "quarter_end",
        "opening_nav",
        "calls",
        "distributions",
        change.cast(WHOLE).alias("valuation_change"),
        F.col("nav").alias("closing_nav"),
    )


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names; tests compare the jobs with it.

TYPE_ORDER_SQL = "CASE transaction_type WHEN 'CALL' THEN 0 WHEN 'DISTRIBUTION' THEN 1 ELSE 2 END"

NAV_EVENTS_CTE = f"""clean AS ({CLEAN_FUND_LEDGER_SQL}),
events AS (
  SELECT * FROM clean
  WHERE transaction_type IN ('CALL', 'DISTRIBUTION', 'VALUATION')
    AND fund_name IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
)"""

COLLAPSED_CTE = f"""{NAV_EVENTS_CTE},
collapsed AS (
  SELECT fund_name, transaction_type, transaction_date,
         max(transaction_amount) AS transaction_amount, count(*) AS source_rows
  FROM events GROUP BY fund_name, transaction_type, transaction_date
)"""

LATEST_INDEX_COLLAPSED_CTE = f"""{NAV_EVENTS_CTE},
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY fund_name, transaction_type, transaction_date
           ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC) AS rn
  FROM events
),
collapsed AS (
  SELECT fund_name, transaction_type, transaction_date, transaction_amount FROM ranked WHERE rn = 1
)"""


def nav_chain_sql(collapsed_cte: str, kind: str = "DECIMAL(38,0)") -> str:
    return f"""{collapsed_cte},
segmented AS (
  SELECT *, {TYPE_ORDER_SQL} AS type_order,
         CAST(sum(CASE WHEN transaction_type = 'VALUATION' THEN 1 ELSE 0 END) OVER (
           PARTITION BY fund_name ORDER BY transaction_date, {TYPE_ORDER_SQL}
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS segment
  FROM collapsed
),
navs AS (
  SELECT *, CAST(sum(transaction_amount) OVER (
           PARTITION BY fund_name, segment ORDER BY transaction_date, type_order
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {kind}) AS nav
  FROM segmented
)"""


NAV_CTE = nav_chain_sql(COLLAPSED_CTE)

DAILY_CTE = f"""{NAV_CTE},
daily AS (
  SELECT fund_name, transaction_date AS date, arg_max(nav, type_order) AS nav
  FROM navs GROUP BY fund_name, transaction_date
)"""

KEY_SQL = "md5(fund_name || '-' || strftime(transaction_date, '%Y-%m-%d'))"

SAME_DAY_COLLAPSE_SQL = f"WITH {COLLAPSED_CTE} SELECT * FROM collapsed"

VALUATION_SEGMENTS_SQL = f"""WITH {NAV_CTE}
SELECT fund_name, transaction_type, transaction_date, transaction_amount, segment FROM segmented"""

FUND_NAV_SQL = f"""WITH {NAV_CTE}
SELECT {KEY_SQL} AS surrogate_key, fund_name, transaction_date AS date, nav FROM navs"""

FUND_NAV_LATEST_INDEX_SQL = f"""WITH {nav_chain_sql(LATEST_INDEX_COLLAPSED_CTE)}
SELECT {KEY_SQL} AS surrogate_key, fund_name, transaction_date AS date, nav FROM navs"""

FUND_NAV_DAILY_SQL = f"""WITH {DAILY_CTE}
SELECT md5(fund_name || '-' || strftime(date, '%Y-%m-%d')) AS surrogate_key, fund_name, date, nav FROM daily"""

FUND_NAV_AS_OF_SQL = f"""WITH {DAILY_CTE}
SELECT fund_name, max(date) AS nav_date, arg_max(nav, date) AS nav
FROM daily WHERE date <= DATE '2021-12-31' GROUP BY fund_name"""

QUARTER_END_SQL = "last_day(make_date(CAST(q // 4 AS BIGINT), CAST((q % 4) * 3 + 3 AS BIGINT), 1))"

FUND_NAV_QUARTERLY_SQL = f"""WITH {DAILY_CTE},
spans AS (
  SELECT fund_name, min(year(date) * 4 + quarter(date) - 1) AS q0, max(year(date) * 4 + quarter(date) - 1) AS q1
  FROM daily GROUP BY fund_name
),
quarters AS (
  SELECT fund_name, {QUARTER_END_SQL} AS quarter_end
  FROM (SELECT fund_name, unnest(generate_series(q0, q1)) AS q FROM spans)
)
SELECT q.fund_name, q.quarter_end, max(d.date) AS nav_date, arg_max(d.nav, d.date) AS nav
FROM quarters q JOIN daily d ON d.fund_name = q.fund_name AND d.date <= q.quarter_end
GROUP BY q.fund_name, q.quarter_end"""

FUND_NAV_SWINGS_SQL = f"""WITH {DAILY_CTE},
pairs AS (
  SELECT fund_name, date, lag(date) OVER w AS previous_date, lag(nav) OVER w AS previous_nav, nav
  FROM daily WINDOW w AS (PARTITION BY fund_name ORDER BY date)
)
SELECT fund_name, date, previous_date, previous_nav, nav,
       CAST(nav - previous_nav AS DOUBLE) / CAST(abs(previous_nav) AS DOUBLE) AS change
FROM pairs
WHERE previous_nav IS NOT NULL AND previous_nav <> 0 AND abs(nav - previous_nav) >= 0.5 * abs(previous_nav)"""

FUND_FLOW_TOTALS_SQL = f"""WITH clean AS ({CLEAN_FUND_LEDGER_SQL})
SELECT fund_name,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'COMMITMENT' THEN transaction_amount END), 0) AS DECIMAL(38,0)) AS commitment_total,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'CALL' THEN transaction_amount END), 0) AS DECIMAL(38,0)) AS call_total,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'DISTRIBUTION' THEN transaction_amount END), 0) AS DECIMAL(38,0)) AS distribution_total,
       count(*) FILTER (WHERE transaction_type = 'VALUATION') AS valuations,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM clean WHERE transaction_type IN ('COMMITMENT', 'CALL', 'DISTRIBUTION', 'VALUATION')
GROUP BY fund_name"""

SAME_DAY_CONFLICTS_SQL = f"""WITH {NAV_EVENTS_CTE},
per_type AS (
  SELECT fund_name, transaction_date, transaction_type, count(*) AS n FROM events GROUP BY ALL
)
SELECT fund_name, transaction_date AS date, string_agg(transaction_type, ',' ORDER BY transaction_type) AS types,
       CAST(sum(n) AS BIGINT) AS source_rows
FROM per_type GROUP BY fund_name, transaction_date HAVING count(*) > 1"""

SIGN_ANOMALIES_SQL = f"""WITH clean AS ({CLEAN_FUND_LEDGER_SQL})
SELECT fund_name, transaction_index, transaction_date, transaction_type, transaction_amount FROM clean
WHERE (transaction_type = 'CALL' AND transaction_amount < 0)
   OR (transaction_type = 'DISTRIBUTION' AND transaction_amount > 0)"""

VALUATION_GAPS_SQL = f"""WITH clean AS ({CLEAN_FUND_LEDGER_SQL}),
covered AS (
  SELECT DISTINCT fund_name, year(transaction_date) * 4 + quarter(transaction_date) - 1 AS q FROM clean
  WHERE transaction_type = 'VALUATION' AND fund_name IS NOT NULL AND transaction_date IS NOT NULL
),
spans AS (SELECT fund_name, min(q) AS q0, max(q) AS q1 FROM covered GROUP BY fund_name),
inside AS (
  SELECT fund_name, unnest(generate_series(q0 + 1, q1 - 1)) AS q FROM spans WHERE q1 - q0 > 1
)
SELECT fund_name, {QUARTER_END_SQL} AS quarter_end FROM inside
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.fund_name = inside.fund_name AND c.q = inside.q)"""

FUND_SIZE_CONFLICTS_SQL = f"""WITH clean AS ({CLEAN_FUND_LEDGER_SQL})
SELECT fund_name, count(DISTINCT fund_size) AS sizes, min(fund_size) AS min_size, max(fund_size) AS max_size,
       count(fund_size) AS rows
FROM clean WHERE fund_size IS NOT NULL GROUP BY fund_name HAVING count(DISTINCT fund_size) > 1"""

NAV_REPORT_EXTRACT_SQL = f"""SELECT * FROM ({FUND_NAV_SQL})
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'"""

QUARTERLY_CTE = f"""{DAILY_CTE},
spans AS (
  SELECT fund_name, min(year(date) * 4 + quarter(date) - 1) AS q0, max(year(date) * 4 + quarter(date) - 1) AS q1
  FROM daily GROUP BY fund_name
),
quarters AS (
  SELECT fund_name, {QUARTER_END_SQL} AS quarter_end
  FROM (SELECT fund_name, unnest(generate_series(q0, q1)) AS q FROM spans)
),
quarterly AS (
  SELECT q.fund_name, q.quarter_end, arg_max(d.nav, d.date) AS nav
  FROM quarters q JOIN daily d ON d.fund_name = q.fund_name AND d.date <= q.quarter_end
  GROUP BY q.fund_name, q.quarter_end
)"""

ROLL_FORWARD_CTE = f"""{QUARTERLY_CTE},
flows AS (
  SELECT fund_name, last_day(make_date(year(transaction_date), quarter(transaction_date) * 3, 1)) AS quarter_end,
         sum(CASE WHEN transaction_type = 'CALL' THEN transaction_amount END) AS calls,
         sum(CASE WHEN transaction_type = 'DISTRIBUTION' THEN transaction_amount END) AS distributions
  FROM collapsed WHERE transaction_type IN ('CALL', 'DISTRIBUTION') GROUP BY ALL
),
roll_forward AS (
  SELECT q.fund_name, q.quarter_end,
         CAST(coalesce(lag(q.nav) OVER (PARTITION BY q.fund_name ORDER BY q.quarter_end), 0) AS DECIMAL(38,0)) AS opening_nav,
         CAST(coalesce(f.calls, 0) AS DECIMAL(38,0)) AS calls,
         CAST(coalesce(f.distributions, 0) AS DECIMAL(38,0)) AS distributions,
         q.nav AS closing_nav
  FROM quarterly q LEFT JOIN flows f ON q.fund_name = f.fund_name AND q.quarter_end = f.quarter_end
)"""

NAV_ROLL_FORWARD_SQL = f"""WITH {ROLL_FORWARD_CTE}
SELECT fund_name, quarter_end, opening_nav, calls, distributions,
       CAST(closing_nav - opening_nav - calls - distributions AS DECIMAL(38,0)) AS valuation_change, closing_nav
FROM roll_forward"""
