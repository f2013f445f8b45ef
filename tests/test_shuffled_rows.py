"""Ledger rows are shuffled once, without columns that a result lacks, and never sorted before that."""

from __future__ import annotations

import re
from datetime import date
from hashlib import md5

import pytest

from navforge.operators import versions
from navforge.sources.ledgers import COMPANY_COLUMNS
from navforge.sources.store import TableStore


@pytest.fixture
def static_plans(spark):
    """Plans that name their shuffles before they run."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def companies(spark):
    """Versions of two sheet rows; those of the first differ only in their description."""
    rows = [
        ("F", "C1", "One", "Valuation", "1", "31/12/2020", "10", "b", "FR", None, 1),
        ("F", "C1", "One", "Valuation", "1", "31/12/2020", "10", "a", "FR", None, 1),
        ("F", "C1", "One", "Valuation", "2", "31/12/2020", "5", "a", "FR", None, 1),
        ("F", "C1", "One", "Valuation", "2", "31/12/2020", "7", "a", "FR", None, 2),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COMPANY_COLUMNS) + ", extract_id long")


@pytest.fixture
def extracts(spark):
    return spark.sql("select * from values (1L, timestamp_ntz'2020-01-02 00:00:00'), (2L, timestamp_ntz'2020-01-03 00:00:00') as t(extract_id, extracted_at)")


def test_versions_are_chosen_after_the_shuffle(companies, extracts, static_plans):
    found = plan(versions.company_ledger_upsert(companies, extracts))
    shuffle = found.index("Exchange hashpartitioning(transaction_index")
    assert "Aggregate" in found[:shuffle] and "Aggregate" not in found[shuffle:]


def test_description_decides_nothing_else(companies, extracts, static_plans):
    whole = versions.company_ledger_upsert(companies, extracts)
    bare = versions.company_ledger_upsert(companies, extracts, described=False)
    assert sorted(bare.collect()) == sorted(whole.drop("sector", "country", "region").collect())
    assert [r.transaction_amount for r in bare.orderBy("raw_index").collect()] == [10, 7]
    assert "sector" not in plan(bare).split("Exchange hashpartitioning(transaction_index")[0]


def test_states_of_two_times_share_a_shuffle(companies, extracts, static_plans):
    before, after = (versions.company_ledger_upsert(companies, extracts.where(f"extracted_at <= timestamp_ntz'2020-01-0{n} 12:00:00'"), described=False) for n in (2, 3))
    assert "ReusedExchange" in plan(before.union(after))


def test_tables_are_written_with_zstandard(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write(spark.range(3), "numbers")
    assert list(tmp_path.glob("numbers/*/*.zstd.parquet"))
