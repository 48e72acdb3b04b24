"""Test the reports published to the output directory."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from crossfoot import labels
from crossfoot.operators import reports as operators
from crossfoot.plans import reports
from crossfoot.sources.store import Store
from tests.made_up import make_ledger_line
from tests.support import append_input_files, assert_matches_sql, settings


def read_parquet_rows(directory_uri):
    files = sorted(Path(urlparse(directory_uri).path).glob("*.parquet"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def test_reports_are_sorted_and_mismatched_totals_are_not_published(
    spark, messy_dir, tmp_path, monkeypatch
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reports.publish_reports(spark, messy_dir, str(tmp_path))
    published_store = Store(spark, str(tmp_path))
    for name in (labels.MAIN_OUTPUT, labels.AGGREGATION, labels.SUMMARY):
        row_numbers = [
            row["row_no"] for row in read_parquet_rows(*published_store.folders(name))
        ]
        assert row_numbers == list(range(1, len(row_numbers) + 1))

    tax_by_year = operators.tax_by_year
    monkeypatch.setattr(
        operators, "tax_by_year", lambda detail_df, _: tax_by_year(detail_df.limit(9))
    )
    with pytest.raises(operators.TotalsMismatchError):
        reports.publish_reports(spark, messy_dir, str(tmp_path))
    assert Store(spark, str(tmp_path)).tables == published_store.tables


def test_deviation_outbox_is_partitioned_by_company(spark, messy_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    outbox_df = reports.deviation_outbox(spark, messy_dir, output_dir)
    assert_matches_sql(outbox_df.drop("report_location"), messy_dir, "outbox_figures")
    for entry in outbox_df.collect():
        gstins = [row["gstin"] for row in read_parquet_rows(entry.report_location)]
        assert gstins == [entry.gstin] * entry.deviation_lines

    register = [
        make_ledger_line(1, "A1", 1000, 180),
        make_ledger_line(2, "A2", 50, 9, gstin="x" * 500),
    ]
    corrected_dir = append_input_files(
        tmp_path, purchase_register=register, portal_statement=register[:1]
    )
    deviations_df = reports.customer_deviation_report(spark, corrected_dir, output_dir)
    assert [row.gstin for row in deviations_df.collect()] == ["x" * 500]
    assert not Store(spark, output_dir).has(reports.OUTBOX)
