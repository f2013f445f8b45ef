"""The NAV jobs reproduce the published result tables from ledgers that yield them.

The ledgers below are reconstructed so that the documented formulas give every
published figure: three funds with their sizes, valuations, commitments, one
call, two distributions and one lower duplicate valuation; thirteen holdings
valued quarterly (amounts in millions). The two 2020-06-30 holdings of the
third fund have no fund NAV on that date, which the ratio method drops.
The funds, companies and amounts are fictional, made up for these tables.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from navforge.operators.cleaning import clean_company_ledger, clean_fund_ledger
from navforge.operators.company_nav import (
    commitment_ownership,
    company_nav_by_commitment,
    company_nav_pro_rata,
    company_nav_ratio_sum,
)
from navforge.operators.fund_nav import fund_nav, fund_nav_daily

PALISADE = "Palisade Ridge Capital"
SUMMITVALE = "Summitvale Equity Group"
IRONBROOK = "Ironbrook Capital Partners"

QUARTERS = ("2020-12-31", "2021-03-31", "2021-06-30", "2021-09-30", "2021-12-31")
SIZES = {PALISADE: 1_000_000_000, SUMMITVALE: 300_000_000, IRONBROOK: 100_000_000}
VALUATIONS = {
    PALISADE: (8_500_000, 9_000_000, 9_800_000, 11_000_000, 12_000_000),
    SUMMITVALE: (10_000_000, 11_000_000, 12_000_000, 12_000_000, 13_000_000),
    IRONBROOK: (50_000_000, None, 70_000_000, None, 71_000_000),
}
OTHER_EVENTS = (
    (PALISADE, "Commitment", "2020-01-15", 10_000_000),
    (SUMMITVALE, "Commitment", "2020-01-15", 15_000_000),
    (IRONBROOK, "Commitment", "2020-01-15", 100_000_000),
    (PALISADE, "Call", "2021-07-15", 1_000_000),
    (PALISADE, "Distribution", "2021-08-11", -300_000),
    (SUMMITVALE, "Distribution", "2021-07-01", -1_000_000),
    (SUMMITVALE, "Valuation", "2021-12-31", 12_500_000),
)
HOLDING_DATES = ("2020-06-30",) + QUARTERS
HOLDINGS = {
    (PALISADE, "Brightridge Technologies"): (None, 150, 155, 170, 175, 175),
    (PALISADE, "Evermark Industries"): (None, 50, 60, 70, 90, 90),
    (PALISADE, "Nexora Energy Solutions"): (None, 70, 80, 110, 110, 110),
    (PALISADE, "Triton Forge Manufacturing"): (None, 60, 65, 65, 80, 120),
    (PALISADE, "Velcoris Data Systems"): (None, 300, 320, 320, 320, 380),
    (PALISADE, "Zephiron Biopharma"): (None, 200, 200, 210, 220, 220),
    (PALISADE, "Other Assets"): (None, 20, 20, 35, 105, 105),
    (SUMMITVALE, "Axentis Financial"): (None, 15, 19, 20, 20, 25),
    (SUMMITVALE, "Stellarion Robotics"): (None, 17, 20, 30, 25, 30),
    (SUMMITVALE, "Zephiron Biopharma"): (None, 155, 180, 185, 190, 200),
    (SUMMITVALE, "Other Assets"): (None, 5, 5, 5, 5, 5),
    (IRONBROOK, "Solstice Foods"): (66, 45, None, None, None, 67),
    (IRONBROOK, "Other Assets"): (4, 5, None, None, None, 4),
}

COMPANIES = {company for _, company in HOLDINGS}

# Published fund NAV by fund and date.
FUND_NAV = {
    IRONBROOK: {"2020-12-31": 50000000, "2021-06-30": 70000000, "2021-12-31": 71000000},
    PALISADE: {
        "2020-12-31": 8500000, "2021-03-31": 9000000, "2021-06-30": 9800000, "2021-07-15": 10800000,
        "2021-08-11": 10500000, "2021-09-30": 11000000, "2021-12-31": 12000000,
    },
    SUMMITVALE: {
        "2020-12-31": 10000000, "2021-03-31": 11000000, "2021-06-30": 12000000, "2021-07-01": 11000000,
        "2021-09-30": 12000000, "2021-12-31": 13000000,
    },
}

# Published company NAV by commitment, dates 2020-06-30 then the five quarter ends.
BY_COMMITMENT = {
    "Axentis Financial": (None, 750000, 950000, 1000000, 1000000, 1250000),
    "Brightridge Technologies": (None, 1500000, 1550000, 1700000, 1750000, 1750000),
    "Evermark Industries": (None, 500000, 600000, 700000, 900000, 900000),
    "Nexora Energy Solutions": (None, 700000, 800000, 1100000, 1100000, 1100000),
    "Other Assets": (4000000, 5450000, 450000, 600000, 1300000, 5300000),
    "Solstice Foods": (66000000, 45000000, None, None, None, 67000000),
    "Stellarion Robotics": (None, 850000, 1000000, 1500000, 1250000, 1500000),
    "Triton Forge Manufacturing": (None, 600000, 650000, 650000, 800000, 1200000),
    "Velcoris Data Systems": (None, 3000000, 3200000, 3200000, 3200000, 3800000),
    "Zephiron Biopharma": (None, 9750000, 11000000, 11350000, 11700000, 12200000),
}

# Published company NAV by the ratio method, at the five quarter ends.
RATIO_SUM = {
    "Axentis Financial": (49791270, 64411102, 69297300, 70863160, 90458325),
    "Brightridge Technologies": (147839400, 152233560, 135115830, 107050300, 106995875),
    "Evermark Industries": (49279800, 58929120, 55635930, 55054440, 55026450),
    "Nexora Energy Solutions": (68991720, 78572160, 87427890, 67288760, 67254550),
    "Other Assets": (91864565, 36593330, 45142290, 81945970, 157527994),
    "Solstice Foods": (499999995, None, None, None, 1260249967),
    "Stellarion Robotics": (56430106, 67801160, 103945950, 88578950, 108549990),
    "Triton Forge Manufacturing": (59135760, 63839880, 51661935, 48937280, 73368600),
    "Velcoris Data Systems": (295678800, 314288640, 254335680, 195749120, 232333900),
    "Zephiron Biopharma": (711628990, 806640840, 807907815, 807777540, 858175700),
}

# Pro-rata figures that differ from the commitment method (company, date).
PRO_RATA_DIFFERENCES = {
    ("Axentis Financial", "2020-12-31"): "781250.000000",
    ("Axentis Financial", "2021-03-31"): "933035.714286",
    ("Stellarion Robotics", "2020-12-31"): "885416.666667",
    ("Stellarion Robotics", "2021-03-31"): "982142.857143",
    ("Zephiron Biopharma", "2020-12-31"): "10072916.666667",
    ("Zephiron Biopharma", "2021-03-31"): "10839285.714286",
    ("Other Assets", "2020-12-31"): "5460416.666667",
    ("Other Assets", "2021-03-31"): "445535.714286",
}


def day_first(iso: str) -> str:
    y, m, d = iso.split("-")
    return f"{d}/{m}/{y}"


def thousands(n: int) -> str:
    return f"{n:,}"


@pytest.fixture(scope="module")
def ledgers(spark):
    fund_rows = []
    for fund, amounts in VALUATIONS.items():
        for day, amount in zip(QUARTERS, amounts):
            if amount is not None:
                fund_rows.append((fund, "Valuation", day, amount))
    fund_rows.extend(OTHER_EVENTS)
    raw_funds = spark.createDataFrame(
        [
            (f, thousands(SIZES[f]), t, str(i + 1), day_first(d), thousands(a), "Sector", "USA", "North America", 1)
            for i, (f, t, d, a) in enumerate(fund_rows)
        ],
        "fund_name string, fund_size string, transaction_type string, transaction_index string, "
        "transaction_date string, transaction_amount string, sector string, country string, region string, "
        "extract_id bigint",
    )
    company_rows = []
    for (fund, company), amounts in HOLDINGS.items():
        for day, millions in zip(HOLDING_DATES, amounts):
            if millions is not None:
                company_rows.append((fund, company, day, millions * 1_000_000))
    raw_companies = spark.createDataFrame(
        [
            (f, f"CO-{sorted(COMPANIES).index(c)}", c, "Valuation", str(i + 1), day_first(d), thousands(a), "Sector", "NA", "NA", 2)
            for i, (f, c, d, a) in enumerate(company_rows)
        ],
        "fund_name string, company_id string, company_name string, transaction_type string, "
        "transaction_index string, transaction_date string, transaction_amount string, sector string, "
        "country string, region string, extract_id bigint",
    )
    return clean_fund_ledger(raw_funds), clean_company_ledger(raw_companies)


def as_map(df, key_cols, value_col):
    return {tuple(str(r[k]) for k in key_cols): r[value_col] for r in df.collect()}


def test_fund_nav_gives_the_16_published_rows(ledgers):
    funds, _ = ledgers
    got = as_map(fund_nav(funds), ("fund_name", "date"), "nav")
    want = {(f, d): Decimal(v) for f, days in FUND_NAV.items() for d, v in days.items()}
    assert len(want) == 16
    assert got == want


def test_company_nav_by_commitment_gives_the_49_published_rows(ledgers):
    funds, companies = ledgers
    got = as_map(company_nav_by_commitment(companies, commitment_ownership(funds)), ("company_name", "date"), "company_nav")
    want = {
        (c, d): Decimal(v)
        for c, values in BY_COMMITMENT.items()
        for d, v in zip(HOLDING_DATES, values)
        if v is not None
    }
    assert len(want) == 49
    assert got == want


def test_company_nav_ratio_sum_gives_the_47_published_rows(ledgers):
    funds, companies = ledgers
    got = as_map(
        company_nav_ratio_sum(companies, fund_nav(funds)), ("company_name", "company_valuation_date"), "company_nav"
    )
    want = {
        (c, d): Decimal(v) for c, values in RATIO_SUM.items() for d, v in zip(QUARTERS, values) if v is not None
    }
    assert len(want) == 47
    assert got == want


def test_pro_rata_differs_from_commitment_method_only_where_shares_differ(ledgers):
    funds, companies = ledgers
    got = as_map(company_nav_pro_rata(companies, fund_nav_daily(funds)), ("company_name", "date"), "company_nav")
    want = {
        (c, d): Decimal(v)
        for c, values in BY_COMMITMENT.items()
        for d, v in zip(HOLDING_DATES, values)
        if v is not None and d != "2020-06-30"
    }
    want.update({k: Decimal(v) for k, v in PRO_RATA_DIFFERENCES.items()})
    assert len(want) == 47
    assert got == want


def test_surrogate_key_of_a_fund_day(ledgers):
    funds, _ = ledgers
    row = fund_nav(funds).where(f"fund_name = '{PALISADE}' AND date = DATE '2021-03-31'").first()
    assert row.surrogate_key == "8b48bfb315ab4f319e6048723e53453d"
    assert row.date == date(2021, 3, 31)
