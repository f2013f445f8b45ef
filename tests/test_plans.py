"""Plan shape: batch jobs stay on the JVM, never pair all rows, and shuffle only where they must."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from navforge.plans import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_JOBS = (
    "fund_nav_daily",
    "fund_nav_latest_index",
    "valuation_segments",
    "fund_nav_quarterly",
    "fund_nav_swings",
    "nav_roll_forward",
    "fund_performance_multiples",
    "unfunded_commitment",
    "holding_nav_ratio",
    "company_nav_pro_rata",
    "compare_nav_methods",
    "orphan_valuations",
    "ownership_gaps",
    "sector_exposure",
    "nav_swings",
    "top_companies_by_nav",
    "check_date_format",
    "check_unique",
    "column_profile",
    "duplicate_rows",
    "name_variants",
    "late_arrivals",
    "audit_columns",
    "standardize_country",
    "region_mismatches",
    "valuation_gaps",
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_batch_plans_have_no_python_and_no_all_pairs_join(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for op in PYTHON_OPERATORS + ALL_PAIRS:
        assert op not in text, f"{name} plans {op}"


@pytest.mark.parametrize("name", ("fund_nav_daily", "valuation_segments"))
def test_fund_nav_shuffles_once_to_collapse_and_once_for_the_windows(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    hashed = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert len(hashed) == 2, hashed


def test_scans_read_only_the_columns_they_need(spark, folder):
    text = plan_text(jobs.first_valuation_date(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("sector" not in s and "transaction_amount" not in s for s in schemas)
