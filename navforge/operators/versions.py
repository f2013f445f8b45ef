"""Current versions of sheet rows across exports, and their audit stamps.

Every export re-sends some sheet rows, sometimes with a corrected amount.
Versions of a sheet row share its raw ``transaction_index`` text. The current
version comes from the export with the latest ``extracted_at`` (then the
largest ``extract_id``); within that export the row with the largest cleaned
amount (NULL lowest) wins, then the smallest raw values column by column in
table order (NULL first). "Latest wins" is associative, so merging all exports
at once equals applying them one at a time in order.

The choice is a single ``min`` over a preference key in one grouped
aggregate. The key holds the row's values itself, so a row crosses the network
once. Rows are dealt out by sheet row first: few of them repeat in one task, and
combining them before the shuffle would sort, and spill, all rows of each task. The
list of exports is joined afterwards, so the states of two times share that shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navforge.functions.parsing import whole_number, whole_number_sql
from navforge.operators.cleaning import (
    CLEAN_COMPANY_COLUMNS_SQL,
    CLEAN_FUND_COLUMNS_SQL,
    clean_company_columns,
    clean_fund_columns,
)
from navforge.sources.ledgers import COMPANY_COLUMNS, FUND_COLUMNS

_EPOCH = datetime(1970, 1, 1)


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 of a ``timestamp_ntz``; no time zone is involved."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col)


def with_load_time(raw: DataFrame, extracts: DataFrame) -> DataFrame:
    """Attach each row's ``extracted_at``; rows of unknown exports are dropped."""
    manifest = extracts.select("extract_id", "extracted_at")
    return raw.join(manifest, "extract_id")


def _preference(business: tuple[str, ...], cleaned_amount: Column) -> Column:
    """Ascending key: the smallest key is the current version."""
    return F.struct(
        (-micros_since_epoch("extracted_at")).alias("_t"),
        (-F.col("extract_id")).alias("_e"),
        cleaned_amount.isNull().alias("_amount_missing"),
        (-cleaned_amount).alias("_amount"),
        *[F.col(c).alias(f"_raw_{i}") for i, c in enumerate(business)],
    )


def current_versions(
    raw: DataFrame, extracts: DataFrame, business: tuple[str, ...], cleaned_amount: Column
) -> DataFrame:
    """One row per raw ``transaction_index``: ``raw_index``, ``extract_id`` and the raw business columns."""
    loaded = with_load_time(raw.select(*business, "extract_id").repartition("transaction_index"), extracts)
    rest = tuple(c for c in business if c != "transaction_index")  # the same in all versions
    values = {c: F.col(f"v._raw_{i}") for i, c in enumerate(rest)} | {"transaction_index": F.col("raw_index")}
    return (
        loaded.groupBy(F.col("transaction_index").alias("raw_index"))
        .agg(F.min(_preference(rest, cleaned_amount)).alias("v"))
        .select("raw_index", (-F.col("v._e")).alias("extract_id"), *(values[c].alias(c) for c in business))
    )


def fund_ledger_upsert(fund_raw: DataFrame, extracts: DataFrame) -> DataFrame:
    """The current fund ledger: one cleaned row per sheet row, the latest export's version winning."""
    current = current_versions(fund_raw, extracts, FUND_COLUMNS, whole_number("transaction_amount"))
    return current.select("raw_index", "extract_id", *clean_fund_columns())


def company_ledger_upsert(company_raw: DataFrame, extracts: DataFrame, described: bool = True) -> DataFrame:
    """The current company ledger: one cleaned row per sheet row, the latest export's version winning.

    Without ``described``, sector, country and region are left out and not shuffled. They are compared
    last in the choice of a version, so the other columns stay the same.
    """
    kept = len(COMPANY_COLUMNS) if described else COMPANY_COLUMNS.index("sector")
    current = current_versions(company_raw, extracts, COMPANY_COLUMNS[:kept], whole_number("transaction_amount"))
    return current.select("raw_index", "extract_id", *clean_company_columns()[:kept])


def audit_columns(fund_raw: DataFrame, extracts: DataFrame) -> DataFrame:
    """When each current fund-ledger row was first loaded and when it last changed.

    A version is the tuple of the nine raw business columns (NULL equal to
    NULL). ``last_changed_at`` is the earliest load of the current version at or
    after the latest load of any other version; with one version it equals
    ``first_loaded_at``. The window per sheet row holds one row per version and
    load time of that row, a size bounded by how often the row was re-sent.
    """
    business = FUND_COLUMNS
    loaded = with_load_time(fund_raw, extracts)
    # One row per sheet row, version and load time, with the best preference
    # key seen there; the ledger is scanned once and duplicates collapse map-side.
    loads = loaded.groupBy(
        "transaction_index", F.struct(*business).alias("_version"), "extracted_at"
    ).agg(F.min(_preference(business, whole_number("transaction_amount"))).alias("_pref"))
    per_row = Window.partitionBy("transaction_index")
    current = F.min_by("_version", "_pref").over(per_row)
    is_current = F.col("_version").eqNullSafe(F.col("_current"))
    tagged = loads.withColumn("_current", current).withColumn(
        "_other_latest", F.max(F.when(~is_current, F.col("extracted_at"))).over(per_row)
    )
    changed_at = F.when(
        is_current & (F.col("_other_latest").isNull() | (F.col("extracted_at") >= F.col("_other_latest"))),
        F.col("extracted_at"),
    )
    return tagged.groupBy("transaction_index").agg(
        F.min("extracted_at").alias("first_loaded_at"),
        F.min(changed_at).alias("last_changed_at"),
    )


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names; tests compare the jobs with it.


def _ranked_sql(table: str, columns: tuple[str, ...]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in columns)
    return f"""loaded AS (
  SELECT r.*, e.extracted_at FROM {table} r JOIN ledger_extracts e ON r.extract_id = e.extract_id
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY transaction_index
           ORDER BY extracted_at DESC, extract_id DESC,
                    {whole_number_sql('transaction_amount')} DESC NULLS LAST, {order}) AS rn
  FROM loaded
)"""


FUND_CURRENT_CTE = _ranked_sql("fund_ledger", FUND_COLUMNS) + f""",
current_funds AS (
  SELECT transaction_index AS raw_index, extract_id, {CLEAN_FUND_COLUMNS_SQL} FROM ranked WHERE rn = 1
)"""

COMPANY_CURRENT_CTE = _ranked_sql("company_ledger", COMPANY_COLUMNS) + f""",
current_companies AS (
  SELECT transaction_index AS raw_index, extract_id, {CLEAN_COMPANY_COLUMNS_SQL} FROM ranked WHERE rn = 1
)"""

FUND_LEDGER_UPSERT_SQL = f"WITH {FUND_CURRENT_CTE} SELECT * FROM current_funds"
COMPANY_LEDGER_UPSERT_SQL = f"WITH {COMPANY_CURRENT_CTE} SELECT * FROM current_companies"

_SAME_VERSION = " AND ".join(f"l.{c} IS NOT DISTINCT FROM c.{c}" for c in FUND_COLUMNS)

AUDIT_COLUMNS_SQL = f"""WITH {_ranked_sql("fund_ledger", FUND_COLUMNS)},
current_version AS (SELECT * FROM ranked WHERE rn = 1),
tagged AS (
  SELECT l.transaction_index, l.extracted_at, ({_SAME_VERSION}) AS is_current
  FROM loaded l JOIN current_version c ON l.transaction_index = c.transaction_index
),
with_other AS (
  SELECT *, max(CASE WHEN NOT is_current THEN extracted_at END) OVER (PARTITION BY transaction_index) AS other_latest
  FROM tagged
)
SELECT transaction_index, min(extracted_at) AS first_loaded_at,
       min(CASE WHEN is_current AND (other_latest IS NULL OR extracted_at >= other_latest) THEN extracted_at END)
         AS last_changed_at
FROM with_other GROUP BY transaction_index"""

REFERENCE_SQL = {
    "fund_ledger_upsert": FUND_LEDGER_UPSERT_SQL,
    "company_ledger_upsert": COMPANY_LEDGER_UPSERT_SQL,
    "audit_columns": AUDIT_COLUMNS_SQL,
}
