"""Tests for schema enforcement on input tables."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crossfoot.sources.schemas import TABLES
from crossfoot.sources.tables import MissingColumnsError, read_table


def test_read_table_applies_declared_column_order_and_types(spark, tmp_path):
    source_data = {
        "tcount": ["3"],
        "note": ["spare"],
        "bday": [date(2020, 1, 2)],
        "account_id": [7],
    }
    pq.write_table(pa.table(source_data), tmp_path / "count_log.parquet")
    log_df = read_table(spark, str(tmp_path), "count_log")
    assert log_df.schema == TABLES["count_log"]
    assert log_df.collect() == [(7, datetime(2020, 1, 2), 3)]


def test_read_table_reports_missing_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"account_id": [7], "tcount": [3]}), tmp_path / "count_log.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match=r"count_log lacks the columns \['bday'\]"
    ):
        read_table(spark, str(tmp_path), "count_log")
