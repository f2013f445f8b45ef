"""Sources and sinks: CSV exports, the seed lookup, reports, the table store and table docs."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest

from navforge.operators.cleaning import clean_fund_ledger
from navforge.operators.fund_nav import fund_nav
from navforge.sources.store import TableStore

HEADER = "fund_name, fund_size ,transaction_type,transaction_index,transaction_date,transaction_amount,sector,country,region"


def write_file(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="navforge-sources-")


def test_writing_a_table_replaces_it(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    store.write(spark.range(2), "t")
    assert store.read("t").count() == 2


def test_a_write_that_stops_leaves_the_old_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(5), "kept")
    with pytest.raises(Exception):
        store.write(spark.range(100).selectExpr("id", "if(id = 99, raise_error('stopped'), 1) x"), "kept")
    assert store.read("kept").count() == 5 and store.read("kept").columns == ["id"]
    store.stage(spark.range(7), "kept")
    assert store.read("kept").count() == 5
