"""Properties of fund NAV and the pro-rata split over generated ledgers."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from navforge.operators.cleaning import clean_company_ledger, clean_fund_ledger
from navforge.operators.company_nav import company_nav_pro_rata
from navforge.operators.fund_nav import fund_nav, fund_nav_daily

FUND_SCHEMA = (
    "fund_name string, fund_size string, transaction_type string, transaction_index string, "
    "transaction_date string, transaction_amount string, sector string, country string, region string, "
    "extract_id bigint"
)
COMPANY_SCHEMA = (
    "fund_name string, company_id string, company_name string, transaction_type string, "
    "transaction_index string, transaction_date string, transaction_amount string, sector string, "
    "country string, region string, extract_id bigint"
)
START = date(2021, 1, 1)

events = st.lists(
    st.tuples(
        st.sampled_from(["F1", "F2"]),
        st.sampled_from(["Call", "Distribution", "Valuation"]),
        st.integers(0, 6),
        st.integers(-1000, 1000),
    ),
    min_size=1,
    max_size=25,
)


def raw_funds(spark, rows, partitions):
    data = [
        (f, "1000", t, str(i), (START + timedelta(days=d)).strftime("%d/%m/%Y"), str(a), None, None, None, 1)
        for i, (f, t, d, a) in enumerate(rows)
    ]
    return spark.createDataFrame(data, FUND_SCHEMA).repartition(partitions)


def brute_force_daily(rows):
    """Day-grain NAV by plain Python: collapse by max, apply CALL, DISTRIBUTION, VALUATION per day."""
    collapsed = {}
    for f, t, d, a in rows:
        key = (f, d, t.upper())
        collapsed[key] = max(collapsed.get(key, a), a)
    order = {"CALL": 0, "DISTRIBUTION": 1, "VALUATION": 2}
    result = {}
    for fund in {k[0] for k in collapsed}:
        nav = 0
        for (_, d, t) in sorted((k for k in collapsed if k[0] == fund), key=lambda k: (k[1], order[k[2]])):
            a = collapsed[(fund, d, t)]
            nav = a if t == "VALUATION" else nav + a
            result[(fund, START + timedelta(days=d))] = nav
    return result


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, partitions=st.integers(1, 4))
def test_day_grain_nav_matches_a_brute_force_and_ignores_partitioning(spark, rows, partitions):
    got = {
        (r.fund_name, r.date): int(r.nav)
        for r in fund_nav_daily(clean_fund_ledger(raw_funds(spark, rows, partitions))).collect()
    }
    assert got == brute_force_daily(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_event_grain_nav_does_not_depend_on_row_order(spark, rows):
    forward = sorted(map(tuple, fund_nav(clean_fund_ledger(raw_funds(spark, rows, 1))).collect()))
    backward = sorted(map(tuple, fund_nav(clean_fund_ledger(raw_funds(spark, rows[::-1], 3))).collect()))
    assert forward == backward


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    nav=st.integers(1, 10**9),
    holdings=st.lists(st.integers(1, 10**7), min_size=1, max_size=6),
)
def test_pro_rata_shares_add_up_to_fund_nav(spark, nav, holdings):
    funds = spark.createDataFrame([("F", "1", "Valuation", "1", "01/01/2021", str(nav), None, None, None, 1)], FUND_SCHEMA)
    companies = spark.createDataFrame(
        [("F", f"C{i}", f"C{i}", "Valuation", str(i), "01/01/2021", str(v), None, None, None, 1) for i, v in enumerate(holdings)],
        COMPANY_SCHEMA,
    )
    shares = company_nav_pro_rata(clean_company_ledger(companies), fund_nav_daily(clean_fund_ledger(funds))).collect()
    total = sum(r.company_nav for r in shares)
    assert abs(total - Decimal(nav)) <= Decimal("0.000001") * len(holdings)
