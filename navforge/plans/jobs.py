"""Jobs: each reads the ledger tables of a folder and runs one operator end to end.

Every job takes ``(spark, folder)``, where ``folder`` holds the raw tables as
Parquet (see ``navforge.sources.ledgers``), and returns a DataFrame. Jobs whose
purpose is to publish a table (clean ledgers, NAV tables, dimensions, check
failures) write it under the session's shared table root, in a namespace named
after the folder, and return the table as read back. Jobs that write several
tables (the NAV build, the check suites, the published tables with docs) keep
them in their own sub-folder, so jobs running side by side never replace each
other's inputs. Other jobs return lazy DataFrames.
"""

from __future__ import annotations

import hashlib
import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.operators import checks as C
from navforge.operators import cleaning, company_links, company_nav, currency, dimensional, fund_links, holdings, investor, quality, restatements, returns, versions
from navforge.operators import fund_nav as fn
from navforge.plans import dimension_history
from navforge.plans import nav_build as build
from navforge.plans import nav_refresh as refresh
from navforge.sources import ledgers as L
from navforge.sources.report import report_extract, write_report
from navforge.sources.store import TableStore

# Parameters of the reports, as the jobs run them.
AS_OF = date(2021, 12, 31)
SWING_THRESHOLD = 0.5
LATE_DAYS = 365
TOP_K = 10
REPORT_START = date(2020, 1, 1)
REPORT_END = date(2021, 12, 31)
REPORT_RUN_DATE = date(2027, 1, 9)
LIFE_CYCLE_AS_OF = date(2025, 12, 31)
IDLE_DAYS = 365
RETURNS_AS_OF = date(2025, 12, 31)
DIFF_BEFORE = datetime(2025, 12, 31)
DIFF_AFTER = datetime(2026, 3, 1)


def store_for(spark: SparkSession, folder: str) -> TableStore:
    """Table store for jobs over ``folder``: a namespace named after the folder.

    The name carries a short hash of the full path, so two input folders with
    the same base name never share tables, ingestion logs or stream checkpoints.
    """
    path = os.path.normpath(os.path.abspath(folder)) if "://" not in folder else folder.rstrip("/")
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:8]
    return TableStore.for_session(spark, f"{os.path.basename(path)}-{digest}")


def _clean_funds(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_fund_ledger(L.fund_ledger(spark, folder))


def _clean_companies(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_company_ledger(L.company_ledger(spark, folder))


def _current_funds(spark: SparkSession, folder: str) -> DataFrame:
    return versions.fund_ledger_upsert(L.fund_ledger(spark, folder), L.ledger_extracts(spark, folder))


# Staging and cleaning


def stage_fund_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fund sheet's staging view ``stg_fund_ledger`` and return it."""
    cleaning.stage_fund_ledger(L.fund_ledger(spark, folder)).createOrReplaceTempView("stg_fund_ledger")
    return spark.table("stg_fund_ledger")


def stage_company_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the company sheet's staging view ``stg_company_ledger`` and return it."""
    cleaning.stage_company_ledger(L.company_ledger(spark, folder)).createOrReplaceTempView("stg_company_ledger")
    return spark.table("stg_company_ledger")


def clean_fund_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean fund ledger, replacing the previous one."""
    return store_for(spark, folder).write(_clean_funds(spark, folder), build.CLEAN_FUND_TABLE)


def clean_company_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean company ledger, replacing the previous one."""
    return store_for(spark, folder).write(_clean_companies(spark, folder), build.CLEAN_COMPANY_TABLE)


def clean_fund_ledger_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the fund ledger, failing before any write when a value cannot be read."""
    raw = L.fund_ledger(spark, folder)
    cleaning.require_readable(raw, cleaning.FUND_PARSED)
    return store_for(spark, folder).write(cleaning.clean_fund_ledger(raw), build.CLEAN_FUND_TABLE)


def parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of unreadable raw values and return it."""
    found = cleaning.ledger_parse_failures(L.fund_ledger(spark, folder), L.company_ledger(spark, folder))
    return store_for(spark, folder).write(found, "parse_failures")


def nullify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.nullify_tokens(L.company_ledger(spark, folder))


def standardize_country(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.standardize_country(L.company_ledger(spark, folder), L.country_aliases(spark, folder))


def region_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.region_mismatches(L.company_ledger(spark, folder), L.country_aliases(spark, folder))


def non_integer_index(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.ledger_non_integer_index(L.fund_ledger(spark, folder), L.company_ledger(spark, folder))


# Fund NAV


def fund_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Write the event-grain fund NAV table, replacing the previous one."""
    return store_for(spark, folder).write(fn.fund_nav(_clean_funds(spark, folder)), build.FUND_NAV_TABLE)


def fund_nav_daily(spark: SparkSession, folder: str) -> DataFrame:
    return fn.fund_nav_daily(_clean_funds(spark, folder))


def fund_nav_latest_index(spark: SparkSession, folder: str) -> DataFrame:
    return fn.fund_nav(_clean_funds(spark, folder), duplicates="latest_index")


def same_day_collapse(spark: SparkSession, folder: str) -> DataFrame:
    return fn.collapse_same_day(_clean_funds(spark, folder))


def valuation_segments(spark: SparkSession, folder: str) -> DataFrame:
    collapsed = fn.collapse_same_day(_clean_funds(spark, folder)).drop("source_rows")
    return fn.valuation_segments(collapsed)


def fund_nav_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return fn.fund_nav_as_of(fn.fund_nav_daily(_clean_funds(spark, folder)), AS_OF)


def fund_nav_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    return fn.fund_nav_quarterly(fn.fund_nav_daily(_clean_funds(spark, folder)))


def fund_nav_swings(spark: SparkSession, folder: str) -> DataFrame:
    return fn.fund_nav_swings(fn.fund_nav_daily(_clean_funds(spark, folder)), SWING_THRESHOLD)


def nav_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    return fn.nav_roll_forward(_clean_funds(spark, folder))


def fund_performance_multiples(spark: SparkSession, folder: str) -> DataFrame:
    return investor.fund_performance_multiples(investor.investor_accounts(_current_funds(spark, folder)))


def unfunded_commitment(spark: SparkSession, folder: str) -> DataFrame:
    return investor.unfunded_commitment(investor.investor_accounts(_current_funds(spark, folder)))


def fund_life_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return investor.fund_life_cycle(_current_funds(spark, folder), LIFE_CYCLE_AS_OF, IDLE_DAYS)


def nav_build_diff(spark: SparkSession, folder: str, before_at: datetime = DIFF_BEFORE, after_at: datetime = DIFF_AFTER) -> DataFrame:
    """Fund and company NAV rows that exports taken between two times changed."""
    return restatements.nav_build_diff(
        L.fund_ledger(spark, folder), L.company_ledger(spark, folder), L.ledger_extracts(spark, folder), before_at, after_at
    )


def fund_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    return fn.fund_flow_totals(_clean_funds(spark, folder))


def same_day_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return fn.same_day_conflicts(_clean_funds(spark, folder))


def sign_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return fn.sign_anomalies(_clean_funds(spark, folder))


def valuation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return fn.valuation_gaps(_clean_funds(spark, folder))


def fund_size_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return fn.fund_size_conflicts(_clean_funds(spark, folder))


# Company NAV


def first_valuation_date(spark: SparkSession, folder: str) -> DataFrame:
    return company_nav.first_valuation_date(_clean_funds(spark, folder))


def commitment_ownership(spark: SparkSession, folder: str) -> DataFrame:
    return company_nav.commitment_ownership(_clean_funds(spark, folder))


def _by_commitment(spark: SparkSession, folder: str) -> DataFrame:
    funds = _clean_funds(spark, folder)
    return company_nav.company_nav_by_commitment(
        _clean_companies(spark, folder), company_nav.commitment_ownership(funds)
    )


def company_nav_by_commitment(spark: SparkSession, folder: str) -> DataFrame:
    """Write the company NAV table (commitment method), replacing the previous one."""
    return store_for(spark, folder).write(_by_commitment(spark, folder), build.COMPANY_NAV_TABLE)


def holding_totals(spark: SparkSession, folder: str) -> DataFrame:
    return company_nav.holding_totals(_clean_companies(spark, folder))


def holding_nav_ratio(spark: SparkSession, folder: str) -> DataFrame:
    holdings = company_nav.holding_totals(_clean_companies(spark, folder))
    return company_nav.holding_nav_ratio(holdings, fn.fund_nav(_clean_funds(spark, folder)))


def company_nav_ratio_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ratio-method company NAV table, replacing the previous one."""
    result = company_nav.company_nav_ratio_sum(
        _clean_companies(spark, folder), fn.fund_nav(_clean_funds(spark, folder))
    )
    return store_for(spark, folder).write(result, build.COMPANY_NAV_NEW_TABLE)


def _pro_rata(spark: SparkSession, folder: str) -> DataFrame:
    return company_nav.company_nav_pro_rata(
        _clean_companies(spark, folder), fn.fund_nav_daily(_clean_funds(spark, folder))
    )


def company_nav_pro_rata(spark: SparkSession, folder: str) -> DataFrame:
    return _pro_rata(spark, folder)


def compare_nav_methods(spark: SparkSession, folder: str) -> DataFrame:
    return company_nav.compare_nav_methods(_by_commitment(spark, folder), _pro_rata(spark, folder))


def orphan_valuations(spark: SparkSession, folder: str) -> DataFrame:
    return company_nav.orphan_valuations(_clean_companies(spark, folder), fn.fund_nav(_clean_funds(spark, folder)))


def ownership_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return company_nav.ownership_gaps(
        _clean_companies(spark, folder), company_nav.commitment_ownership(_clean_funds(spark, folder))
    )


def sector_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return company_nav.sector_exposure(
        _clean_companies(spark, folder), company_nav.commitment_ownership(_clean_funds(spark, folder))
    )


def nav_swings(spark: SparkSession, folder: str) -> DataFrame:
    return company_nav.nav_swings(_by_commitment(spark, folder), SWING_THRESHOLD)


def top_companies_by_nav(spark: SparkSession, folder: str) -> DataFrame:
    return company_nav.top_companies_by_nav(_by_commitment(spark, folder), TOP_K)


# Checks


def _results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    funds = _clean_funds(spark, folder)
    companies = _clean_companies(spark, folder)
    nav = fn.fund_nav(funds)
    return {
        "fund_nav": nav,
        "company_nav": company_nav.company_nav_by_commitment(companies, company_nav.commitment_ownership(funds)),
        "company_nav_new": company_nav.company_nav_ratio_sum(companies, nav),
    }


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ledger rows where a required column is NULL, one row per row and column."""
    keep = ("transaction_index", "extract_id")
    parts = [
        C.row_failures(raw, _declared(model, C.NOT_NULL), keep)
        for model, raw in (("fund_data", L.fund_ledger(spark, folder)), ("company_data", L.company_ledger(spark, folder)))
    ]
    return parts[0].unionByName(parts[1]).select("model", "column_name", *keep)


def _declared(model: str, check_name: str) -> tuple[C.Check, ...]:
    """The declared source checks of one kind for one model."""
    return tuple(c for c in C.SOURCE_CHECKS if c.model == model and c.check_name == check_name)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys occurring more than once in each NAV result."""
    out = None
    for model, df in _results(spark, folder).items():
        found = C.unique(df, "surrogate_key").select(F.lit(model).alias("model"), "value", "occurrences")
        out = found if out is None else out.unionByName(found)
    return out


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transaction types outside each sheet's declared list, with counts."""
    (fund_check,) = _declared("fund_data", C.ACCEPTED_VALUES)
    (company_check,) = _declared("company_data", C.ACCEPTED_VALUES)
    parts = [
        C.accepted_values(L.fund_ledger(spark, folder), "transaction_type", fund_check.values).withColumn(
            "model", F.lit(fund_check.model)
        ),
        C.accepted_values(L.company_ledger(spark, folder), "transaction_type", company_check.values).withColumn(
            "model", F.lit(company_check.model)
        ),
    ]
    return parts[0].unionByName(parts[1]).select("model", "value", "occurrences")


def check_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Date values that do not read as ISO dates, over the raw ledgers and the three NAV results."""
    ledgers = {
        "fund_data": L.fund_ledger(spark, folder),
        "company_data": L.company_ledger(spark, folder),
    }
    out = None
    for model, df in ledgers.items():
        found = C.row_failures(
            df, (C.Check(model, C.DATE_FORMAT, "transaction_date"),), ("transaction_index",)
        ).select("model", "value", "transaction_index")
        out = found if out is None else out.unionByName(found)
    for model, df in _results(spark, folder).items():
        column = "company_valuation_date" if model == "company_nav_new" else "date"
        found = C.row_failures(df, (C.Check(model, C.DATE_FORMAT, column),), ()).select(
            "model", "value", F.lit(None).cast("string").alias("transaction_index")
        )
        out = out.unionByName(found)
    return out


def source_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 15 source checks, store their failing rows, and return one row per check."""
    store = store_for(spark, folder).child("source_checks")
    counts = build.run_source_checks(spark, store, L.fund_ledger(spark, folder), L.company_ledger(spark, folder))
    return store.write(counts, "check_results/source")


def result_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three NAV results, run the 18 result checks on them, and return one row per check."""
    store = store_for(spark, folder).child("result_checks")
    results = build.build_results(store, _clean_funds(spark, folder), _clean_companies(spark, folder))
    return store.write(build.run_result_checks(spark, store, results), "check_results/result")


def conditional_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Valuation rows (type stripped of white space) whose cleaned amount is NULL, with the raw amount."""
    from navforge.functions.text import strip_white_space

    raw = L.fund_ledger(spark, folder)
    rows = raw.select(*cleaning.clean_fund_columns(), F.col("transaction_amount").alias("raw_amount"))
    condition = strip_white_space("transaction_type") == fn.VALUATION
    keep = [F.col("fund_name"), F.col("transaction_index"), F.col("transaction_date"), F.col("raw_amount")]
    return C.conditional_not_null(rows, "transaction_amount", condition, keep)


def check_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_failure_rate(L.check_runs(spark, folder))


def failure_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return C.failure_rate_monthly(L.check_runs(spark, folder))


def extract_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.extract_row_counts(
        L.ledger_extracts(spark, folder), L.fund_ledger(spark, folder), L.company_ledger(spark, folder)
    )


# Quality reports


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ledger_duplicate_rows(L.fund_ledger(spark, folder), L.company_ledger(spark, folder))


def company_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.company_identity_conflicts(L.company_ledger(spark, folder))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.name_variants(L.fund_ledger(spark, folder), L.company_ledger(spark, folder))


def link_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Write both ledgers with a common fund key, and return the spellings that it joins."""
    funds, companies = L.fund_ledger(spark, folder), L.company_ledger(spark, folder)
    store = store_for(spark, folder).child("linked_ledgers")
    links = store.write(fund_links.link_ledgers(funds, companies), "fund_links")
    store.write(fund_links.add_fund_key(funds, links), "fund_ledger")
    store.write(fund_links.add_fund_key(companies, links), "company_ledger")
    return links


def company_master(spark: SparkSession, folder: str) -> DataFrame:
    """Write the company ledger with one key per company, and return the ids and names that it joins."""
    companies = L.company_ledger(spark, folder)
    store = store_for(spark, folder).child("company_master")
    master = store.write(company_links.company_master(companies, store), "companies")
    store.write(company_links.add_company_key(companies, master), "company_ledger")
    return master


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ledger_column_profile(L.fund_ledger(spark, folder), L.company_ledger(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    def rows(raw: DataFrame, sheet: str) -> DataFrame:
        from navforge.functions.parsing import day_first_date

        return raw.select(
            F.lit(sheet).alias("sheet"),
            F.col("transaction_index").alias("raw_index"),
            "extract_id",
            "fund_name",
            day_first_date("transaction_date").alias("transaction_date"),
        )

    both = rows(L.fund_ledger(spark, folder), L.FUND_SHEET).unionByName(
        rows(L.company_ledger(spark, folder), L.COMPANY_SHEET)
    )
    return quality.late_arrivals(both, L.ledger_extracts(spark, folder), LATE_DAYS)


# Versions and dimensions


def fund_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all fund exports into the current fund ledger table and return it."""
    current = versions.fund_ledger_upsert(L.fund_ledger(spark, folder), L.ledger_extracts(spark, folder))
    return store_for(spark, folder).write(current, "current_fund_ledger")


def company_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all company exports into the current company ledger table and return it."""
    current = versions.company_ledger_upsert(L.company_ledger(spark, folder), L.ledger_extracts(spark, folder))
    return store_for(spark, folder).write(current, "current_company_ledger")


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    return versions.audit_columns(L.fund_ledger(spark, folder), L.ledger_extracts(spark, folder))


def dim_fund(spark: SparkSession, folder: str) -> DataFrame:
    return store_for(spark, folder).write(dimensional.dim_fund(_clean_funds(spark, folder)), "dim_fund")


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    return store_for(spark, folder).write(dimensional.dim_company(_clean_companies(spark, folder)), "dim_company")


def fact_fund_transactions(spark: SparkSession, folder: str) -> DataFrame:
    current = versions.fund_ledger_upsert(L.fund_ledger(spark, folder), L.ledger_extracts(spark, folder))
    return store_for(spark, folder).write(dimensional.fact_fund_transactions(current), "fact_fund_transactions")


def _company_facts(spark: SparkSession, folder: str) -> DataFrame:
    current = versions.company_ledger_upsert(L.company_ledger(spark, folder), L.ledger_extracts(spark, folder), described=False)
    return dimensional.fact_company_valuations(current)


def fact_company_valuations(spark: SparkSession, folder: str) -> DataFrame:
    return store_for(spark, folder).write(_company_facts(spark, folder), "fact_company_valuations")


def bridge_company_fund(spark: SparkSession, folder: str) -> DataFrame:
    bridge = dimensional.bridge_company_fund(_company_facts(spark, folder))
    return store_for(spark, folder).write(bridge, "bridge_company_fund")


# Pipeline and reports


def nav_build(spark: SparkSession, folder: str) -> DataFrame:
    """Check, clean, value and check again; return one row per declared check."""
    store = store_for(spark, folder).child("nav_build")
    return build.nav_build(spark, L.fund_ledger(spark, folder), L.company_ledger(spark, folder), store)


def nav_report_extract(
    spark: SparkSession, folder: str, start: date | None = REPORT_START, end: date | None = REPORT_END, run_date: date = REPORT_RUN_DATE
) -> DataFrame:
    """Extract fund NAV from ``start`` to ``end`` and write it as a CSV report named by ``run_date`` when not empty.

    Without both bounds the report holds the whole table.
    """
    nav = fn.fund_nav(_clean_funds(spark, folder))
    store = store_for(spark, folder)
    kept = store.write(report_extract(nav, start, end, "date"), "nav_report_rows")
    write_report(kept, store.path("reports"), run_date)
    return kept


def publish_table_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three NAV tables with column descriptions, table docs and owner and team labels.

    Returns one row per published column with its type, description and the
    table's description, owner and team, as read back from the stored files.
    """
    from navforge.sources.publish import NAV_TABLE_DOCS, column_docs, publish, write_table_docs

    store = store_for(spark, folder).child("published")
    funds = _clean_funds(spark, folder)
    companies = _clean_companies(spark, folder)
    docs = {d.name: d for d in NAV_TABLE_DOCS}
    nav = publish(spark, store, fn.fund_nav(funds), docs["fund_nav"])
    publish(
        spark,
        store,
        company_nav.company_nav_by_commitment(companies, company_nav.commitment_ownership(funds)),
        docs["company_nav"],
    )
    publish(spark, store, company_nav.company_nav_ratio_sum(companies, nav), docs["company_nav_new"])
    write_table_docs(spark, store, NAV_TABLE_DOCS)
    return column_docs(spark, store, NAV_TABLE_DOCS)


def nav_refresh(spark: SparkSession, folder: str, before_at: datetime = DIFF_BEFORE, after_at: datetime = DIFF_AFTER) -> DataFrame:
    """Take new exports into the stored NAV tables and return all their rows."""
    return refresh.nav_refresh(
        store_for(spark, folder).child("nav_refresh"), L.fund_ledger(spark, folder), L.company_ledger(spark, folder), L.ledger_extracts(spark, folder), before_at, after_at
    )


def dimension_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the history of the fund and company dimensions up to date and return it."""
    store = store_for(spark, folder).child("dimension_history")
    return dimension_history.update_history(store, L.fund_ledger(spark, folder), L.company_ledger(spark, folder), L.ledger_extracts(spark, folder))


def fund_irr(spark: SparkSession, folder: str, as_of: date = RETURNS_AS_OF) -> DataFrame:
    return returns.fund_irr(returns.fund_flows(_current_funds(spark, folder), as_of))


def vintage_benchmark(spark: SparkSession, folder: str, as_of: date = RETURNS_AS_OF) -> DataFrame:
    return returns.vintage_benchmark(returns.fund_flows(_current_funds(spark, folder), as_of))


def fund_nav_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Write fund NAV in US dollars, and the ledger rows that no exchange rate fits."""
    store = store_for(spark, folder)
    tables = (L.read_table(spark, folder, name) for name in ("transaction_currencies", "exchange_rates"))
    ledger = store.checkpoint(currency.dollar_ledger(_current_funds(spark, folder), *tables), "dollar_ledger")
    store.write(currency.unpriced_rows(ledger), "fund_rows_without_rate")
    return store.write(currency.fund_nav_usd(ledger), "fund_nav_usd")


def holding_performance(spark: SparkSession, folder: str, as_of: date = RETURNS_AS_OF) -> DataFrame:
    companies = versions.company_ledger_upsert(L.company_ledger(spark, folder), L.ledger_extracts(spark, folder), described=False)
    return holdings.holding_performance(L.read_table(spark, folder, "holding_transactions"), companies, as_of)
