"""Staging and cleaning of the raw ledgers.

Staging keeps the declared columns exactly as exported. Cleaning types them:
whole-number sizes, indexes and amounts, day-first dates and upper-cased event
types. Cleaning is one projection, so it runs inside whole-stage code generation
and fuses with whatever reads it; it never drops or reorders rows.

Lenient cleaning turns unreadable text into NULL. ``require_readable`` is the
strict form: it counts unreadable values in a single aggregate pass and raises,
naming the column, before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.functions.parsing import day_first_date, is_whole_number_text, whole_number
from navforge.functions.parsing import day_first_date_sql as _date_sql
from navforge.functions.parsing import whole_number_sql as _num_sql
from navforge.functions.text import WHITE_SPACE, matches_token, strip_white_space, strip_white_space_sql
from navforge.sources.ledgers import COMPANY_COLUMNS, COMPANY_SHEET, FUND_COLUMNS, FUND_SHEET

# Columns that cleaning parses, per sheet.
FUND_PARSED = ("fund_size", "transaction_index", "transaction_date", "transaction_amount")
COMPANY_PARSED = ("transaction_index", "transaction_date", "transaction_amount")

# Markers that mean "not available" in descriptive columns.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A")
DESCRIPTIVE_COLUMNS = ("sector", "country", "region")


def stage_fund_ledger(raw: DataFrame) -> DataFrame:
    """Staging view of the fund sheet: the nine declared columns, values untouched."""
    return raw.select(*FUND_COLUMNS)


def stage_company_ledger(raw: DataFrame) -> DataFrame:
    """Staging view of the company sheet: the ten declared columns, values untouched."""
    return raw.select(*COMPANY_COLUMNS)


def _parsed(name: str) -> Column:
    if name == "transaction_date":
        return day_first_date(name).alias(name)
    return whole_number(name).alias(name)


def clean_fund_columns() -> list[Column]:
    """The clean fund-ledger columns as expressions over the raw columns."""
    return [
        F.col("fund_name"),
        _parsed("fund_size"),
        F.upper("transaction_type").alias("transaction_type"),
        _parsed("transaction_index"),
        _parsed("transaction_date"),
        _parsed("transaction_amount"),
        F.col("sector"),
        F.col("country"),
        F.col("region"),
    ]


def clean_company_columns() -> list[Column]:
    """The clean company-ledger columns; the exact marker ``NA`` in country and region becomes NULL."""
    return [
        F.col("fund_name"),
        F.col("company_id"),
        F.col("company_name"),
        F.upper("transaction_type").alias("transaction_type"),
        _parsed("transaction_index"),
        _parsed("transaction_date"),
        _parsed("transaction_amount"),
        F.col("sector"),
        F.when(F.col("country") != "NA", F.col("country")).alias("country"),
        F.when(F.col("region") != "NA", F.col("region")).alias("region"),
    ]


def clean_fund_ledger(raw: DataFrame) -> DataFrame:
    """Type the raw fund ledger; one output row per input row, never fails."""
    return raw.select(*clean_fund_columns())


def clean_company_ledger(raw: DataFrame) -> DataFrame:
    """Type the raw company ledger; one output row per input row, never fails."""
    return raw.select(*clean_company_columns())


def unreadable_counts(raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row: for each parsed column, how many non-NULL raw values cleaning turns into NULL."""
    return raw.agg(
        *[
            F.count_if(F.col(c).isNotNull() & _parsed(c).isNull()).alias(c)
            for c in columns
        ]
    )


def require_readable(raw: DataFrame, columns: tuple[str, ...] = FUND_PARSED) -> None:
    """Raise ``ValueError`` naming the first column that holds unreadable text."""
    counts = unreadable_counts(raw, columns).first()
    bad = [(c, counts[c]) for c in columns if counts[c]]
    if bad:
        detail = ", ".join(f"{c}: {n} unreadable values" for c, n in bad)
        raise ValueError(f"unreadable values in column {bad[0][0]} ({detail})")


def clean_fund_ledger_strict(raw: DataFrame) -> DataFrame:
    """``clean_fund_ledger`` that raises when any size, index, date or amount cannot be read."""
    require_readable(raw, FUND_PARSED)
    return clean_fund_ledger(raw)


def clean_company_ledger_strict(raw: DataFrame) -> DataFrame:
    """``clean_company_ledger`` that raises when any index, date or amount cannot be read."""
    require_readable(raw, COMPANY_PARSED)
    return clean_company_ledger(raw)


def parse_failures(raw: DataFrame, sheet: str, columns: tuple[str, ...]) -> DataFrame:
    """Every raw value that cleaning cannot read: one row per input row and failing column."""
    failures = F.filter(
        F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & _parsed(c).isNull(),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")),
                )
                for c in columns
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        raw.select(
            F.lit(sheet).alias("sheet"),
            "transaction_index",
            "extract_id",
            "fund_name",
            F.explode(failures).alias("f"),
        )
        .select("sheet", "transaction_index", "extract_id", "fund_name", "f.column_name", "f.raw_value")
    )


def ledger_parse_failures(fund_raw: DataFrame, company_raw: DataFrame) -> DataFrame:
    """Quarantine of both ledgers."""
    return parse_failures(fund_raw, FUND_SHEET, FUND_PARSED).unionByName(
        parse_failures(company_raw, COMPANY_SHEET, COMPANY_PARSED)
    )


def nullify_tokens(
    df: DataFrame,
    columns: tuple[str, ...] = DESCRIPTIVE_COLUMNS,
    tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Turn blanks and not-available markers into NULL in ``columns``.

    A value becomes NULL when, stripped of surrounding white space, it equals a
    token ignoring case. Other values are left untrimmed. Applying it twice gives
    the same rows as once.
    """
    return df.select(
        *[
            F.when(~matches_token(c, tokens), F.col(c)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def country_match_key(c: Column | str) -> Column:
    """How a country spelling is matched to an alias: stripped and upper-cased."""
    return F.upper(strip_white_space(c))


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One row per matching key of the alias list (the smallest alias wins a collision)."""
    return (
        aliases.select(
            country_match_key("alias").alias("_alias_key"),
            F.struct("alias", "country", "region").alias("a"),
        )
        .groupBy("_alias_key")
        .agg(F.min("a").alias("a"))
        .select(
            "_alias_key",
            F.col("a.country").alias("_std_country"),
            F.col("a.region").alias("_std_region"),
        )
    )


def standardize_country(company_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map country spellings and codes to one standard country and region.

    The alias list is a fixed lookup; it is broadcast, so the
    hot countries of the ledger never meet in one shuffle partition. Rows whose
    country matches no alias (NULL, blank, ``NA``) keep their values.
    """
    keyed = company_raw.withColumn("_country_key", country_match_key("country"))
    joined = keyed.join(F.broadcast(alias_lookup(aliases)), keyed["_country_key"] == F.col("_alias_key"), "left")
    matched = F.col("_alias_key").isNotNull()
    return joined.select(
        "transaction_index",
        "extract_id",
        "fund_name",
        "company_name",
        F.when(matched, F.col("_std_country")).otherwise(F.col("country")).alias("country"),
        F.when(matched, F.col("_std_region")).otherwise(F.col("region")).alias("region"),
        matched.alias("matched"),
    )


def region_mismatches(company_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Company rows whose region disagrees with the standard region of their country.

    A NULL or blank region counts as a disagreement.
    """
    keyed = company_raw.withColumn("_country_key", country_match_key("country"))
    joined = keyed.join(F.broadcast(alias_lookup(aliases)), keyed["_country_key"] == F.col("_alias_key"), "inner")
    region_key = country_match_key("region")
    differs = region_key.isNull() | (region_key != F.upper(strip_white_space("_std_region")))
    return joined.where(differs).select(
        "transaction_index",
        "extract_id",
        "company_name",
        "country",
        "region",
        F.col("_std_region").alias("expected_region"),
    )


def non_integer_index(raw: DataFrame, sheet: str) -> DataFrame:
    """Rows whose raw ``transaction_index`` is not a whole number (``"12.000"`` passes)."""
    return raw.where(
        F.col("transaction_index").isNotNull() & ~is_whole_number_text("transaction_index")
    ).select(F.lit(sheet).alias("sheet"), "fund_name", "transaction_index", "extract_id")


def ledger_non_integer_index(fund_raw: DataFrame, company_raw: DataFrame) -> DataFrame:
    return non_integer_index(fund_raw, FUND_SHEET).unionByName(
        non_integer_index(company_raw, COMPANY_SHEET)
    )


__all__ = [
    "WHITE_SPACE",
    "clean_company_ledger",
    "clean_fund_ledger",
    "clean_fund_ledger_strict",
    "clean_company_ledger_strict",
    "ledger_non_integer_index",
    "ledger_parse_failures",
    "nullify_tokens",
    "region_mismatches",
    "stage_company_ledger",
    "stage_fund_ledger",
    "standardize_country",
]


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names; tests compare the jobs with it.


STAGE_FUND_LEDGER_SQL = "SELECT " + ", ".join(FUND_COLUMNS) + " FROM fund_ledger"
STAGE_COMPANY_LEDGER_SQL = "SELECT " + ", ".join(COMPANY_COLUMNS) + " FROM company_ledger"

CLEAN_FUND_COLUMNS_SQL = f"""fund_name,
       {_num_sql('fund_size')} AS fund_size,
       upper(transaction_type) AS transaction_type,
       {_num_sql('transaction_index')} AS transaction_index,
       {_date_sql('transaction_date')} AS transaction_date,
       {_num_sql('transaction_amount')} AS transaction_amount,
       sector, country, region"""

CLEAN_FUND_LEDGER_SQL = f"SELECT {CLEAN_FUND_COLUMNS_SQL} FROM fund_ledger"

CLEAN_COMPANY_COLUMNS_SQL = f"""fund_name, company_id, company_name,
       upper(transaction_type) AS transaction_type,
       {_num_sql('transaction_index')} AS transaction_index,
       {_date_sql('transaction_date')} AS transaction_date,
       {_num_sql('transaction_amount')} AS transaction_amount,
       sector,
       CASE WHEN country = 'NA' THEN NULL ELSE country END AS country,
       CASE WHEN region = 'NA' THEN NULL ELSE region END AS region"""

CLEAN_COMPANY_LEDGER_SQL = f"SELECT {CLEAN_COMPANY_COLUMNS_SQL} FROM company_ledger"


def _failures_sql(table: str, sheet: str, columns: tuple[str, ...]) -> str:
    parts = []
    for c in columns:
        parsed = _date_sql(c) if c == "transaction_date" else _num_sql(c)
        parts.append(
            f"SELECT '{sheet}' AS sheet, transaction_index, extract_id, fund_name, "
            f"'{c}' AS column_name, {c} AS raw_value FROM {table} "
            f"WHERE {c} IS NOT NULL AND ({parsed}) IS NULL"
        )
    return "\nUNION ALL\n".join(parts)


PARSE_FAILURES_SQL = (
    _failures_sql("fund_ledger", FUND_SHEET, FUND_PARSED)
    + "\nUNION ALL\n"
    + _failures_sql("company_ledger", COMPANY_SHEET, COMPANY_PARSED)
)

NULLIFY_TOKENS_SQL = (
    "SELECT fund_name, company_id, company_name, transaction_type, transaction_index, "
    "transaction_date, transaction_amount, "
    + ", ".join(
        f"CASE WHEN upper({strip_white_space_sql(c)}) IN ('', 'NA', 'N/A') THEN NULL ELSE {c} END AS {c}"
        for c in DESCRIPTIVE_COLUMNS
    )
    + ", extract_id FROM company_ledger"
)

_ALIASES_SQL = f"""aliases AS (
  SELECT upper({strip_white_space_sql('alias')}) AS k, arg_min(country, alias) AS std_country,
         arg_min(region, alias) AS std_region
  FROM country_aliases GROUP BY 1
)"""

STANDARDIZE_COUNTRY_SQL = f"""WITH {_ALIASES_SQL}
SELECT c.transaction_index, c.extract_id, c.fund_name, c.company_name,
       CASE WHEN a.k IS NOT NULL THEN a.std_country ELSE c.country END AS country,
       CASE WHEN a.k IS NOT NULL THEN a.std_region ELSE c.region END AS region,
       a.k IS NOT NULL AS matched
FROM company_ledger c LEFT JOIN aliases a ON upper({strip_white_space_sql('c.country')}) = a.k"""

REGION_MISMATCHES_SQL = f"""WITH {_ALIASES_SQL}
SELECT c.transaction_index, c.extract_id, c.company_name, c.country, c.region,
       a.std_region AS expected_region
FROM company_ledger c JOIN aliases a ON upper({strip_white_space_sql('c.country')}) = a.k
WHERE c.region IS NULL OR upper({strip_white_space_sql('c.region')}) <> upper({strip_white_space_sql('a.std_region')})"""

NON_INTEGER_INDEX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{sheet}' AS sheet, fund_name, transaction_index, extract_id FROM {table} "
    f"WHERE transaction_index IS NOT NULL AND NOT regexp_full_match(transaction_index, '[+-]?[0-9]+(\\.0+)?')"
    for table, sheet in (("fund_ledger", FUND_SHEET), ("company_ledger", COMPANY_SHEET))
)
