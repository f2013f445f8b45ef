"""Splitting keys changes how joins divide the work, never their result."""

from __future__ import annotations

import os

import pytest
from oracle import diff

from navforge.functions.parsing import whole_number
from navforge.operators import company_nav, fund_nav, versions
from navforge.plans import jobs


@pytest.fixture()
def tables(spark):
    large = spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 11), ("a", 2, 12), ("b", 1, 13), (None, 1, 14), ("c", 3, 15)] * 3,
        "k string, d int, v int",
    )
    small = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 1, "w"), ("d", 9, "q"), (None, 1, "n")],
        "k string, d int, s string",
    )
    return large, small


@pytest.mark.parametrize(
    "name, sql",
    [
        ("company_nav_by_commitment", company_nav.COMPANY_NAV_BY_COMMITMENT_SQL),
        ("company_nav_ratio_sum", company_nav.COMPANY_NAV_RATIO_SUM_SQL),
        ("company_nav_pro_rata", company_nav.COMPANY_NAV_PRO_RATA_SQL),
        ("orphan_valuations", company_nav.ORPHAN_VALUATIONS_SQL),
        ("sector_exposure", company_nav.SECTOR_EXPOSURE_SQL),
    ],
)
def test_company_nav_joins_split_every_fund(spark, data_dir, name, sql):
    folder = os.path.join(data_dir, "sf0.001")
    result = getattr(jobs, name)(spark, folder)
    assert diff(result, folder, sql) is None


def test_current_versions_shuffle_a_row_once(spark):
    raw = spark.createDataFrame([("1", 7, "F", "10")], "transaction_index string, extract_id long, fund_name string, transaction_amount string")
    extracts = spark.sql("select 7L extract_id, timestamp_ntz'2020-01-01 00:00:00' extracted_at")
    found = versions.current_versions(raw, extracts, ("fund_name", "transaction_index", "transaction_amount"), whole_number("transaction_amount"))
    assert found.collect() == [("1", 7, "F", "1", "10")]
    assert "min_by" not in found._jdf.queryExecution().optimizedPlan().toString()
