"""Edge semantics of cleaning, NAV and checks, on small ledgers built here."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from navforge.functions.keys import surrogate_key
from navforge.operators.cleaning import (
    clean_company_ledger,
    clean_fund_ledger,
    clean_fund_ledger_strict,
    nullify_tokens,
)
from navforge.operators.company_nav import (
    commitment_ownership,
    company_nav_by_commitment,
    company_nav_pro_rata,
    company_nav_ratio_sum,
    orphan_valuations,
)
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
D1, D2, D3 = "01/01/2021", "02/01/2021", "03/01/2021"


def funds(spark, rows, size="1000"):
    """Raw fund rows from (type, day-first date, amount[, size]) tuples of fund F."""
    out = []
    for i, r in enumerate(rows):
        kind, day, amount = r[:3]
        out.append(("F", r[3] if len(r) > 3 else size, kind, str(i + 1), day, amount, None, None, None, 1))
    return spark.createDataFrame(out, FUND_SCHEMA)


def companies(spark, rows):
    """Raw company rows from (company id, name, day-first date, amount) tuples held by fund F."""
    out = [
        ("F", cid, name, "Valuation", str(i + 1), day, amount, None, None, None, 1)
        for i, (cid, name, day, amount) in enumerate(rows)
    ]
    return spark.createDataFrame(out, COMPANY_SCHEMA)


def navs(df):
    return [r.nav for r in df.orderBy("date", "nav").collect()]


def test_same_day_duplicates_keep_the_largest_amount_or_the_latest_row(spark):
    raw = funds(spark, [("Valuation", D1, "120"), ("Valuation", D1, "100")])
    assert navs(fund_nav(clean_fund_ledger(raw))) == [Decimal(120)]
    assert navs(fund_nav(clean_fund_ledger(raw), duplicates="latest_index")) == [Decimal(100)]


def test_the_maximum_applies_to_flows_too(spark):
    raw = funds(
        spark,
        [("Valuation", D1, "100"), ("Call", D2, "10"), ("Call", D2, "30"), ("Distribution", D3, "-5"),
         ("Distribution", D3, "-20")],
    )
    assert navs(fund_nav(clean_fund_ledger(raw))) == [Decimal(100), Decimal(130), Decimal(125)]


def test_signs_are_taken_as_recorded(spark):
    raw = funds(spark, [("Valuation", D1, "100"), ("Distribution", D2, "5")])
    assert navs(fund_nav(clean_fund_ledger(raw))) == [Decimal(100), Decimal(105)]


def test_a_valuation_closes_its_day(spark):
    raw = funds(spark, [("Valuation", D1, "100"), ("Call", D2, "10"), ("Valuation", D2, "200")])
    events = fund_nav(clean_fund_ledger(raw)).orderBy("date", "nav").collect()
    assert [r.nav for r in events] == [Decimal(100), Decimal(110), Decimal(200)]
    assert events[1].surrogate_key == events[2].surrogate_key
    assert navs(fund_nav_daily(clean_fund_ledger(raw))) == [Decimal(100), Decimal(200)]


def test_flows_before_the_first_valuation_add_up_from_zero(spark):
    raw = funds(spark, [("Call", D1, "10"), ("Valuation", D2, "100")])
    assert navs(fund_nav(clean_fund_ledger(raw))) == [Decimal(10), Decimal(100)]


def commitment_nav(spark, fund_rows, company_rows):
    f = clean_fund_ledger(funds(spark, fund_rows))
    c = clean_company_ledger(companies(spark, company_rows))
    return company_nav_by_commitment(c, commitment_ownership(f)).collect()


def test_commitments_count_up_to_and_including_the_first_valuation(spark):
    fund_rows = [("Commitment", D1, "100"), ("Commitment", D2, "50"), ("Valuation", D2, "1"), ("Commitment", D3, "500")]
    own = commitment_ownership(clean_fund_ledger(funds(spark, fund_rows))).collect()
    assert [r.ownership for r in own] == [Decimal("0.150000")]
    (row,) = commitment_nav(spark, fund_rows, [("C1", "A", D3, "200")])
    assert row.company_nav == Decimal(30)


def test_a_fund_without_valuation_owns_zero_and_one_without_commitment_owns_null(spark):
    (zero,) = commitment_nav(spark, [("Commitment", D1, "100")], [("C1", "A", D1, "200")])
    assert zero.company_nav == Decimal(0)
    (null,) = commitment_nav(spark, [("Valuation", D1, "100")], [("C1", "A", D1, "200")])
    assert null.company_nav is None


def test_each_fund_size_gives_its_own_ownership_row(spark):
    fund_rows = [("Commitment", D1, "100", "1000"), ("Commitment", D1, "100", "2000"), ("Valuation", D2, "1")]
    own = commitment_ownership(clean_fund_ledger(funds(spark, fund_rows))).orderBy("fund_size").collect()
    assert [r.ownership for r in own] == [Decimal("0.100000"), Decimal("0.050000")]
    (row,) = commitment_nav(spark, fund_rows, [("C1", "A", D2, "200")])
    assert row.company_nav == Decimal(30)


def test_companies_merge_by_name_across_ids(spark):
    fund_rows = [("Commitment", D1, "100"), ("Valuation", D1, "1")]
    (row,) = commitment_nav(spark, fund_rows, [("C1", "A", D1, "200"), ("C2", "A", D1, "300")])
    assert row.company_nav == Decimal(50)


def test_ratio_method_and_pro_rata_split(spark):
    f = clean_fund_ledger(funds(spark, [("Valuation", D1, "100")]))
    c = clean_company_ledger(companies(spark, [("C1", "A", D1, "30"), ("C2", "B", D1, "60")]))
    ratio = {r.company_name: r.company_nav for r in company_nav_ratio_sum(c, fund_nav(f)).collect()}
    assert ratio == {"A": Decimal(150), "B": Decimal(300)}
    split = {r.company_name: r.company_nav for r in company_nav_pro_rata(c, fund_nav_daily(f)).collect()}
    assert split == {"A": Decimal("33.333333"), "B": Decimal("66.666667")}


def test_holdings_without_a_nav_that_day_are_dropped_and_reported(spark):
    f = clean_fund_ledger(funds(spark, [("Valuation", D1, "100")]))
    c = clean_company_ledger(companies(spark, [("C1", "A", D2, "30")]))
    assert company_nav_ratio_sum(c, fund_nav(f)).count() == 0
    (orphan,) = orphan_valuations(c, fund_nav(f)).collect()
    assert (orphan.company_name, orphan.reason) == ("A", "no_nav_on_date")


def test_ratios_are_rounded_to_six_places_before_multiplying(spark):
    fund_rows = [("Commitment", D1, "2", "3"), ("Valuation", D2, "1", "3")]
    own = commitment_ownership(clean_fund_ledger(funds(spark, fund_rows))).first()
    assert own.ownership == Decimal("0.666667")
    (row,) = commitment_nav(spark, fund_rows, [("C1", "A", D2, "3000000")])
    assert row.company_nav == Decimal(2000001)


def test_numbers_are_read_after_removing_commas_and_spaces_and_rounded(spark):
    raw = funds(spark, [("Call", D1, " 1,234 567"), ("Call", D1, "2.5"), ("Call", D1, "-2.5"), ("Call", D1, "(300)"),
                        ("Call", D1, "TBC"), ("Call", D1, None), ("Call", D1, "1e3")])
    amounts = [r.transaction_amount for r in clean_fund_ledger(raw).orderBy("transaction_index").collect()]
    assert amounts == [Decimal(1234567), Decimal(3), Decimal(-3), None, None, None, None]
    index = clean_fund_ledger(raw.withColumn("transaction_index", F.lit("1.000021"))).first()
    assert index.transaction_index == Decimal(1)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01/07/2021", date(2021, 7, 1)),
        ("1/7/2021", date(2021, 7, 1)),
        ("2021-07-01", None),
        ("31/12/20", None),
        (" 01/07/2021", None),
        ("30/02/2021", None),
        ("32/01/2020", None),
        ("29/02/2020", date(2020, 2, 29)),
    ],
)
def test_dates_are_read_day_first(spark, text, expected):
    (row,) = clean_fund_ledger(funds(spark, [("Call", text, "1")])).collect()
    assert row.transaction_date == expected


def test_only_the_exact_marker_na_is_cleared_and_only_for_companies(spark):
    raw_c = companies(spark, [("C1", "A", D1, "1")]).selectExpr(
        "fund_name", "company_id", "company_name", "transaction_type", "transaction_index", "transaction_date",
        "transaction_amount", "sector", "'NA' AS country", "'N/A' AS region", "extract_id",
    )
    row = clean_company_ledger(raw_c).first()
    assert (row.country, row.region) == (None, "N/A")
    raw_f = funds(spark, [("Call", D1, "1")]).selectExpr(
        "fund_name", "fund_size", "transaction_type", "transaction_index", "transaction_date", "transaction_amount",
        "sector", "'NA' AS country", "'N/A' AS region", "extract_id",
    )
    row = clean_fund_ledger(raw_f).first()
    assert (row.country, row.region) == ("NA", "N/A")


def test_nullify_tokens_is_idempotent_and_ignores_case_and_spaces(spark):
    raw = companies(spark, [("C1", "A", D1, "1")]).selectExpr(
        "fund_name", "company_id", "company_name", "transaction_type", "transaction_index", "transaction_date",
        "transaction_amount", "' ' AS sector", "' n/a' AS country", "'North America' AS region", "extract_id",
    )
    once = nullify_tokens(raw)
    row = once.first()
    assert (row.sector, row.country, row.region) == (None, None, "North America")
    assert nullify_tokens(once).collect() == once.collect()


def test_strict_cleaning_stops_on_unreadable_values_and_lenient_gives_null(spark):
    raw = funds(spark, [("Call", "31/02/2021", "(300)", "0")])
    with pytest.raises(ValueError, match="transaction_date"):
        clean_fund_ledger_strict(raw)
    row = clean_fund_ledger(raw).first()
    assert (row.transaction_date, row.transaction_amount) == (None, None)
    own = commitment_ownership(clean_fund_ledger(funds(spark, [("Commitment", D1, "5", "0")]))).first()
    assert own.ownership is None


def test_surrogate_key_writes_null_as_a_token(spark):
    row = spark.createDataFrame([("A", None)], "a string, b date").select(surrogate_key("a", "b").alias("k")).first()
    assert row.k == "241e43d0aad759354762dac9356ef920"
