"""The raw tables and their declared columns.

A ledger folder holds one Parquet dataset per table, named after the table
(``fund_ledger.parquet``, ``company_ledger.parquet``, ``ledger_extracts.parquet``,
``check_runs.parquet``, ``country_aliases.parquet``). Readers return lazy
DataFrames so that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Business columns of the fund sheet, in declared order.
FUND_COLUMNS = (
    "fund_name",
    "fund_size",
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
    "sector",
    "country",
    "region",
)

# Business columns of the company sheet, in declared order.
COMPANY_COLUMNS = (
    "fund_name",
    "company_id",
    "company_name",
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
    "sector",
    "country",
    "region",
)

# Sheet names as the exports and the check history call them.
FUND_SHEET = "fund_data"
COMPANY_SHEET = "company_data"

FUND_LEDGER = "fund_ledger"
COMPANY_LEDGER = "company_ledger"
LEDGER_EXTRACTS = "ledger_extracts"
CHECK_RUNS = "check_runs"
COUNTRY_ALIASES = "country_aliases"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a ledger folder."""
    return spark.read.parquet(table_path(folder, name))


def fund_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FUND_LEDGER)


def company_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COMPANY_LEDGER)


def ledger_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEDGER_EXTRACTS)


def check_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHECK_RUNS)


def country_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTRY_ALIASES)
