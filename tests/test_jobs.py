"""Jobs whose output is files or documentation: the dated report and the published table docs."""

from __future__ import annotations

import os

from navforge.plans import jobs


def test_the_report_job_writes_a_dated_csv_with_the_kept_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    kept = jobs.nav_report_extract(spark, folder)
    path = jobs.store_for(spark, folder).path(os.path.join("reports", "nav_report_20270109"))
    written = spark.read.option("header", True).csv(path)
    assert written.columns == ["surrogate_key", "fund_name", "date", "nav"]
    assert written.count() == kept.count() > 0


def test_published_tables_list_every_column_with_its_description_and_labels(spark, data_dir):
    rows = jobs.publish_table_docs(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert {r.table_name for r in rows} == {"fund_nav", "company_nav", "company_nav_new"}
    assert len(rows) == 12
    assert all(r.description and r.table_description and r.owner and r.team for r in rows)
    assert spark.table("company_nav_new").count() > 0
