"""Company NAV: the investor's look-through value of each portfolio company.

Three methods are provided:

* ``company_nav_by_commitment`` - each valuation times the investor's ownership
  of its fund (commitments up to the first valuation over fund size), summed
  across funds.
* ``company_nav_ratio_sum`` - the published ratio method: each valuation times
  the sum of every holding ratio (fund NAV over holding value) of its fund and
  date. It reproduces the published figures; it is not a pro-rata split.
* ``company_nav_pro_rata`` - the documented method: fund NAV split across
  holdings in proportion to their value.

Plan shape: ownership depends only on the fund, so the sum of ``amount * ownership``
over a company's rows is exact and needs no holdings first; rows and ownership meet on
a bucket (``operators.skew``), so that the rows of a fund of any size are spread over
tasks. The other methods add rows up to holdings (company, fund, date) after one shuffle
by fund and date. Ratios, totals and the joins to them have the same keys and reuse that
shuffle; a fund's rows spread over its dates. Per-(fund, date) totals are aggregates joined
back (one row per key on the small side), never windows.
Ratios are rounded to 6 places before they are multiplied, as published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navforge.functions.keys import surrogate_key
from navforge.functions.parsing import RATIO, WHOLE, ratio, ratio_sql
from navforge.operators.cleaning import CLEAN_COMPANY_LEDGER_SQL, CLEAN_FUND_LEDGER_SQL
from navforge.operators.fund_nav import AMOUNT, COMMITMENT, DAILY_CTE, DATE, FUND, NAV_CTE, TYPE, VALUATION
from navforge.operators.skew import busy_keys, share_join, split_join


def first_valuation_date(clean_funds: DataFrame) -> DataFrame:
    """Each fund's first valuation date (exact type VALUATION with a date; amounts do not matter)."""
    return (
        clean_funds.where((F.col(TYPE) == VALUATION) & F.col(DATE).isNotNull())
        .groupBy(FUND)
        .agg(F.min(DATE).alias("first_valuation_date"))
    )


def commitment_ownership(clean_funds: DataFrame) -> DataFrame:
    """The investor's share of each fund, per fund and fund size.

    Commitments dated on or before the fund's first valuation are totalled and
    divided by the fund size (6 decimals). A fund without a valuation totals 0;
    a NULL or zero size gives NULL ownership; funds without commitments have no
    row. Commitments are first summed per fund, size and date, so the join to
    the first-valuation dates carries one row per commitment day.
    """
    commitments = (
        clean_funds.where(F.col(TYPE) == COMMITMENT)
        .groupBy(FUND, "fund_size", DATE)
        .agg(F.sum(AMOUNT).alias("day_total"))
    )
    dated = commitments.join(first_valuation_date(clean_funds), FUND, "left")
    counted = F.col(DATE).isNotNull() & (F.col(DATE) <= F.col("first_valuation_date"))
    return (
        dated.groupBy(FUND, "fund_size")
        .agg(
            F.max("first_valuation_date").alias("first_valuation_date"),
            F.coalesce(F.sum(F.when(counted, F.col("day_total"))), F.lit(0))
            .cast(WHOLE)
            .alias("total_commitment"),
        )
        .withColumn("ownership", ratio(F.col("total_commitment"), F.col("fund_size")))
    )


def company_rows(clean_companies: DataFrame) -> DataFrame:
    """Company rows that value a company: a date is required; every row counts, repeats included."""
    return clean_companies.where(F.col(DATE).isNotNull())


def holding_totals(clean_companies: DataFrame) -> DataFrame:
    """Total value of each company inside each fund on each date, and how many rows it sums.

    Company names compare as exact text, so ids sharing a name merge; rows with
    no company name are ignored. The result is dealt out by fund and date, which
    the joins and totals that follow need.
    """
    return (
        company_rows(clean_companies)
        .where(F.col("company_name").isNotNull())
        .select("company_name", FUND, DATE, AMOUNT)
        .repartition(FUND, DATE)
        .groupBy("company_name", FUND, DATE)
        .agg(
            F.sum(AMOUNT).cast(WHOLE).alias("company_valuation_in_fund"),
            F.count(F.lit(1)).alias("source_rows"),
        )
    )


def _company_nav_table(shares: DataFrame, date_name: str = "date") -> DataFrame:
    return (
        shares.groupBy("company_name", DATE)
        .agg(F.sum("share").cast(RATIO).alias("company_nav"))
        .select(
            surrogate_key("company_name", DATE).alias("surrogate_key"),
            "company_name",
            F.col(DATE).alias(date_name),
            "company_nav",
        )
    )


def company_nav_by_commitment(clean_companies: DataFrame, ownership: DataFrame) -> DataFrame:
    """Company NAV: valuation times ownership of its fund, summed across funds per company and date.

    A row in a fund with no ownership row contributes one NULL share; a fund
    with several sizes contributes one share per ownership row. The result is
    NULL only when every share is NULL.
    """
    return _company_nav_table(_owned_shares(clean_companies, ownership, "company_name", DATE))


def _owned_shares(clean_companies: DataFrame, ownership: DataFrame, *columns: str) -> DataFrame:
    """The investor's share of each company row with a date and a company name, with some of its columns."""
    rows = company_rows(clean_companies).where(F.col("company_name").isNotNull()).select(*columns, FUND, AMOUNT)
    owned = split_join(rows, ownership.select(FUND, "ownership"), [FUND], "left")
    return owned.select(*columns, (F.col(AMOUNT) * F.col("ownership")).alias("share"))


def holding_nav_ratio(holdings: DataFrame, nav: DataFrame) -> DataFrame:
    """Fund NAV over holding value for holdings whose fund has an event-grain NAV row that day.

    One row per holding and matching NAV row, so a fund with several events on
    the date repeats the holding.
    """
    fund_nav = nav.select(
        F.col("fund_name").alias(FUND), F.col("date").alias(DATE), F.col("nav").alias("fund_nav")
    )
    return holdings.join(fund_nav.hint("merge"), [FUND, DATE]).select(
        "company_name",
        FUND,
        F.col(DATE).alias("company_valuation_date"),
        "company_valuation_in_fund",
        "fund_nav",
        ratio(F.col("fund_nav"), F.col("company_valuation_in_fund")).alias("ratio"),
    )


def ratio_sums(ratios: DataFrame) -> DataFrame:
    """R(fund, date): the sum of every non-NULL holding ratio of the fund on the date."""
    return (
        ratios.groupBy(FUND, F.col("company_valuation_date").alias(DATE))
        .agg(F.sum("ratio").cast(RATIO).alias("ratio_sum"))
    )


def company_nav_ratio_sum(clean_companies: DataFrame, nav: DataFrame) -> DataFrame:
    """Company NAV by the published ratio method.

    Each company row of fund f on date d is kept when f has a ratio row on d and
    is valued at ``amount * R(f, d)``. Summing the ratios per fund and date first
    turns the many-to-many pairing of the original method into a many-to-one join.
    """
    holdings = holding_totals(clean_companies)
    return company_nav_from_sums(holdings, ratio_sums(holding_nav_ratio(holdings, nav)))


def company_nav_from_sums(holdings: DataFrame, sums: DataFrame) -> DataFrame:
    """Company NAV by the published ratio method from holdings and the ratio sums of funds and dates."""
    shares = holdings.join(sums.hint("merge"), [FUND, DATE]).withColumn(
        "share", F.col("company_valuation_in_fund") * F.col("ratio_sum")
    )
    return _company_nav_table(shares, "company_valuation_date")


def company_nav_pro_rata(clean_companies: DataFrame, daily: DataFrame) -> DataFrame:
    """Company NAV as documented: day-grain fund NAV split in proportion to holding values.

    ``share = value * nav / T(f, d)`` rounded once to 6 places, where T is the
    fund's total holding value that day. Holdings on days without a fund NAV
    are dropped. A fund's shares add up to its NAV within rounding.
    """
    holdings = holding_totals(clean_companies)
    fund_days = daily.select(
        F.col("fund_name").alias(FUND), F.col("date").alias(DATE), "nav"
    )
    totals = (
        holdings.groupBy(FUND, DATE)
        .agg(F.sum("company_valuation_in_fund").alias("fund_total"))
        .join(fund_days.hint("merge"), [FUND, DATE], "inner")
    )
    value = F.col("company_valuation_in_fund")
    shares = holdings.join(totals.hint("merge"), [FUND, DATE]).withColumn(
        "share", ratio(value * F.col("nav"), F.col("fund_total"))
    )
    return _company_nav_table(shares)


def compare_nav_methods(by_commitment: DataFrame, pro_rata: DataFrame) -> DataFrame:
    """Company NAV by commitment and by pro-rata split side by side, with their difference."""
    a = by_commitment.select("company_name", "date", F.col("company_nav").alias("nav_commitment"))
    b = pro_rata.select("company_name", "date", F.col("company_nav").alias("nav_pro_rata"))
    return a.join(b, ["company_name", "date"], "full_outer").select(
        "company_name",
        "date",
        F.col("nav_commitment").cast(RATIO).alias("nav_commitment"),
        F.col("nav_pro_rata").cast(RATIO).alias("nav_pro_rata"),
        (F.col("nav_pro_rata") - F.col("nav_commitment")).cast(RATIO).alias("difference"),
    )


def orphan_valuations(clean_companies: DataFrame, nav: DataFrame) -> DataFrame:
    """Company rows that no fund NAV row matches on fund and date, with the reason.

    ``no_fund`` when the fund has no NAV row at all, else ``no_nav_on_date``.
    """
    nav_days = nav.select(F.col("fund_name").alias(FUND), F.col("date").alias(DATE)).distinct()
    nav_funds = nav_days.select(FUND).distinct().withColumn("_has_fund", F.lit(True))
    rows = company_rows(clean_companies)
    busy = busy_keys(rows, [FUND])
    unmatched = share_join(rows, nav_days, [FUND, DATE], busy, "left_anti")
    return share_join(unmatched, nav_funds, [FUND], busy, "left").select(
        FUND,
        "company_id",
        "company_name",
        "transaction_index",
        DATE,
        AMOUNT,
        F.when(F.col("_has_fund"), F.lit("no_nav_on_date")).otherwise(F.lit("no_fund")).alias("reason"),
    )


def ownership_gaps(clean_companies: DataFrame, ownership: DataFrame) -> DataFrame:
    """Funds holding companies whose ownership is missing, sizeless or zero.

    Reasons, in order: ``no_commitment`` (no ownership row), ``no_size`` (every
    ownership value NULL), ``zero_ownership`` (non-NULL values sum to 0).
    """
    held = company_rows(clean_companies).groupBy(FUND).agg(F.count(F.lit(1)).alias("company_rows"))
    owned = ownership.groupBy(FUND).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("ownership").alias("_sized"),
        F.sum("ownership").alias("_total"),
    )
    reason = (
        F.when(F.col("_rows").isNull(), F.lit("no_commitment"))
        .when(F.col("_sized") == 0, F.lit("no_size"))
        .when(F.col("_total") == 0, F.lit("zero_ownership"))
    )
    return (
        held.join(owned, FUND, "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(FUND, "reason", "company_rows")
    )


def sector_exposure(clean_companies: DataFrame, ownership: DataFrame) -> DataFrame:
    """Look-through NAV by company sector and date, from the commitment method's shares.

    Summed over sectors, a date's NAV equals the commitment-method company NAV
    of that date.
    """
    shares = _owned_shares(clean_companies, ownership, "sector", "company_name", DATE)
    per_company = shares.groupBy("sector", DATE, "company_name").agg(F.sum("share").alias("nav"))
    return per_company.groupBy("sector", DATE).agg(
        F.sum("nav").cast(RATIO).alias("nav"), F.count(F.lit(1)).alias("companies")
    ).select("sector", F.col(DATE).alias("date"), "nav", "companies")


def nav_swings(company_nav: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Large moves in a company's NAV between consecutive valuation dates."""
    from navforge.operators.fund_nav import moves

    return moves(company_nav, "company_name", "company_nav", threshold, RATIO)


# Buckets that pre-rank candidates before the final top-k per date.
TOP_K_BUCKETS = 64


def top_companies_by_nav(company_nav: DataFrame, k: int = 10) -> DataFrame:
    """For each date, the ``k`` companies with the largest NAV (ties by name).

    Two-stage top-k: companies are hashed into buckets and ranked within
    (date, bucket) first, so each window partition holds a slice of a date's
    companies; the final rank per date sees at most ``buckets * k`` candidates.
    The result is exact because every company in a date's top k is in its
    bucket's top k.
    """
    rows = company_nav.where(F.col("company_nav").isNotNull()).withColumn(
        "_bucket", F.pmod(F.xxhash64("company_name"), F.lit(TOP_K_BUCKETS))
    )
    order = [F.col("company_nav").desc(), F.col("company_name").asc()]
    local = rows.withColumn(
        "_r", F.row_number().over(Window.partitionBy("date", "_bucket").orderBy(*order))
    ).where(F.col("_r") <= k)
    return (
        local.withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "company_name", "company_nav")
    )


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names; tests compare the jobs with it. Shares are computed per company row,
# as the method defines them, so the reference also checks the jobs'
# aggregate-before-join rewrite.

FIRST_VALUATION_CTE = f"""clean AS ({CLEAN_FUND_LEDGER_SQL}),
first_valuation AS (
  SELECT fund_name, min(transaction_date) AS first_valuation_date FROM clean
  WHERE transaction_type = 'VALUATION' AND transaction_date IS NOT NULL GROUP BY fund_name
)"""

FIRST_VALUATION_DATE_SQL = f"WITH {FIRST_VALUATION_CTE} SELECT * FROM first_valuation"

OWNERSHIP_CTE = f"""{FIRST_VALUATION_CTE},
commitments AS (
  SELECT c.fund_name, c.fund_size, any_value(f.first_valuation_date) AS first_valuation_date,
         CAST(coalesce(sum(CASE WHEN c.transaction_date IS NOT NULL
                                 AND c.transaction_date <= f.first_valuation_date
                                THEN c.transaction_amount END), 0) AS DECIMAL(38,0)) AS total_commitment
  FROM clean c LEFT JOIN first_valuation f ON c.fund_name = f.fund_name
  WHERE c.transaction_type = 'COMMITMENT'
  GROUP BY c.fund_name, c.fund_size
),
ownership AS (
  SELECT *, {ratio_sql('total_commitment', 'fund_size')} AS ownership FROM commitments
)"""

COMMITMENT_OWNERSHIP_SQL = f"WITH {OWNERSHIP_CTE} SELECT * FROM ownership"

COMPANY_ROWS_CTE = f"""companies AS (
  SELECT * FROM ({CLEAN_COMPANY_LEDGER_SQL}) WHERE transaction_date IS NOT NULL
)"""

HOLDINGS_CTE = f"""{COMPANY_ROWS_CTE},
holdings AS (
  SELECT company_name, fund_name, transaction_date,
         CAST(sum(transaction_amount) AS DECIMAL(38,0)) AS company_valuation_in_fund,
         count(*) AS source_rows
  FROM companies WHERE company_name IS NOT NULL
  GROUP BY company_name, fund_name, transaction_date
)"""

HOLDING_TOTALS_SQL = f"WITH {HOLDINGS_CTE} SELECT * FROM holdings"

COMPANY_KEY_SQL = "md5(company_name || '-' || strftime(transaction_date, '%Y-%m-%d'))"

BY_COMMITMENT_CTE = f"""{OWNERSHIP_CTE},
{COMPANY_ROWS_CTE},
by_commitment AS (
  SELECT {COMPANY_KEY_SQL} AS surrogate_key, company_name, transaction_date AS date,
         CAST(sum(k.transaction_amount * o.ownership) AS DECIMAL(38,6)) AS company_nav
  FROM companies k LEFT JOIN ownership o ON k.fund_name = o.fund_name
  WHERE k.company_name IS NOT NULL
  GROUP BY company_name, transaction_date
)"""

COMPANY_NAV_BY_COMMITMENT_SQL = f"WITH {BY_COMMITMENT_CTE} SELECT * FROM by_commitment"

RATIOS_CTE = f"""{NAV_CTE},
{HOLDINGS_CTE},
ratios AS (
  SELECT h.company_name, h.fund_name, h.transaction_date AS company_valuation_date,
         h.company_valuation_in_fund, n.nav AS fund_nav,
         {ratio_sql('n.nav', 'h.company_valuation_in_fund')} AS ratio
  FROM holdings h JOIN navs n ON h.fund_name = n.fund_name AND h.transaction_date = n.transaction_date
)"""

HOLDING_NAV_RATIO_SQL = f"WITH {RATIOS_CTE} SELECT * FROM ratios"

RATIO_SUM_CTE = f"""{RATIOS_CTE},
ratio_sums AS (
  SELECT fund_name, company_valuation_date, CAST(sum(ratio) AS DECIMAL(38,6)) AS r
  FROM ratios GROUP BY fund_name, company_valuation_date
),
ratio_sum_nav AS (
  SELECT {COMPANY_KEY_SQL} AS surrogate_key, company_name, transaction_date AS company_valuation_date,
         CAST(sum(k.transaction_amount * s.r) AS DECIMAL(38,6)) AS company_nav
  FROM companies k JOIN ratio_sums s
    ON k.fund_name = s.fund_name AND k.transaction_date = s.company_valuation_date
  WHERE k.company_name IS NOT NULL
  GROUP BY company_name, transaction_date
)"""

COMPANY_NAV_RATIO_SUM_SQL = f"WITH {RATIO_SUM_CTE} SELECT * FROM ratio_sum_nav"

PRO_RATA_CTE = f"""{DAILY_CTE},
{HOLDINGS_CTE},
fund_totals AS (
  SELECT h.fund_name, h.transaction_date, sum(h.company_valuation_in_fund) AS total, any_value(d.nav) AS nav
  FROM holdings h JOIN daily d ON h.fund_name = d.fund_name AND h.transaction_date = d.date
  GROUP BY h.fund_name, h.transaction_date
),
pro_rata AS (
  SELECT {COMPANY_KEY_SQL} AS surrogate_key, company_name, transaction_date AS date,
         CAST(sum({ratio_sql('CAST(h.company_valuation_in_fund AS HUGEINT) * CAST(t.nav AS HUGEINT)', 't.total')})
              AS DECIMAL(38,6)) AS company_nav
  FROM holdings h JOIN fund_totals t USING (fund_name, transaction_date)
  GROUP BY company_name, transaction_date
)"""

COMPANY_NAV_PRO_RATA_SQL = f"WITH {PRO_RATA_CTE} SELECT * FROM pro_rata"

COMPARE_NAV_METHODS_SQL = f"""WITH {BY_COMMITMENT_CTE},
{PRO_RATA_CTE.replace(COMPANY_ROWS_CTE + ",", "", 1).replace(f"clean AS ({CLEAN_FUND_LEDGER_SQL}),", "", 1)}
SELECT company_name, date, a.company_nav AS nav_commitment, b.company_nav AS nav_pro_rata,
       CAST(b.company_nav - a.company_nav AS DECIMAL(38,6)) AS difference
FROM by_commitment a FULL OUTER JOIN pro_rata b USING (company_name, date)"""

ORPHAN_VALUATIONS_SQL = f"""WITH {NAV_CTE},
{COMPANY_ROWS_CTE}
SELECT fund_name, company_id, company_name, transaction_index, transaction_date, transaction_amount,
       CASE WHEN EXISTS (SELECT 1 FROM navs n WHERE n.fund_name = k.fund_name)
            THEN 'no_nav_on_date' ELSE 'no_fund' END AS reason
FROM companies k
WHERE NOT EXISTS (SELECT 1 FROM navs n WHERE n.fund_name = k.fund_name AND n.transaction_date = k.transaction_date)"""

OWNERSHIP_GAPS_SQL = f"""WITH {OWNERSHIP_CTE},
{COMPANY_ROWS_CTE},
held AS (SELECT fund_name, count(*) AS company_rows FROM companies GROUP BY fund_name),
owned AS (
  SELECT fund_name, count(*) AS n, count(ownership) AS sized, sum(ownership) AS total FROM ownership GROUP BY fund_name
),
reasons AS (
  SELECT h.fund_name,
         CASE WHEN o.fund_name IS NULL THEN 'no_commitment'
              WHEN o.sized = 0 THEN 'no_size'
              WHEN o.total = 0 THEN 'zero_ownership' END AS reason,
         h.company_rows
  FROM held h LEFT JOIN owned o ON h.fund_name = o.fund_name
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

SECTOR_EXPOSURE_SQL = f"""WITH {OWNERSHIP_CTE},
{COMPANY_ROWS_CTE}
SELECT k.sector, k.transaction_date AS date,
       CAST(sum(k.transaction_amount * o.ownership) AS DECIMAL(38,6)) AS nav,
       count(DISTINCT k.company_name) AS companies
FROM companies k LEFT JOIN ownership o ON k.fund_name = o.fund_name
WHERE k.company_name IS NOT NULL
GROUP BY k.sector, k.transaction_date"""

NAV_SWINGS_SQL = f"""WITH {BY_COMMITMENT_CTE},
pairs AS (
  SELECT company_name, date, lag(date) OVER w AS previous_date, lag(company_nav) OVER w AS previous_nav, company_nav
  FROM by_commitment WINDOW w AS (PARTITION BY company_name ORDER BY date)
)
SELECT company_name, date, previous_date, previous_nav, company_nav,
       CAST(company_nav - previous_nav AS DOUBLE) / CAST(abs(previous_nav) AS DOUBLE) AS change
FROM pairs
WHERE previous_nav IS NOT NULL AND previous_nav <> 0 AND company_nav IS NOT NULL
  AND abs(company_nav - previous_nav) >= 0.5 * abs(previous_nav)"""

TOP_COMPANIES_BY_NAV_SQL = f"""WITH {BY_COMMITMENT_CTE},
ranked AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY company_nav DESC, company_name ASC) AS INTEGER) AS rank,
         company_name, company_nav
  FROM by_commitment WHERE company_nav IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10"""
