"""Test helpers for building small tables and asserting on results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossfoot.operators.groups import TASK_ROWS_SETTING
from crossfoot.plain_sql import build_plain_sql
from crossfoot.sources.schemas import TABLES

# Treat groups of a few rows as hot so that small tables exercise the skew-handling paths.
SMALL_TASK_CONF = {TASK_ROWS_SETTING: 4, "spark.sql.shuffle.partitions": 16}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(records, struct_type), struct_type)


def create_table_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(rows, TABLES[name]), TABLES[name])


def append_input_files(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given input table and return the data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows, TABLES[name]),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement and return its (column name, Spark type name) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        types = [str(dtype).lower().replace(" ", "") for dtype in result.types]
        columns = list(
            zip(
                result.columns, (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in types)
            )
        )
        return columns, result.fetchall()


def fetch_sql_rows(data_dir: str, name: str) -> list[dict]:
    """Run the named plain SQL statement and return its rows as dicts."""
    columns, rows = run_sql(data_dir, build_plain_sql(name))
    return [dict(zip(dict(columns), row)) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows are equal as multisets, comparing floats to 12 significant digits."""
    actual_rows = _to_multiset(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _to_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{missing.total()} of {expected_rows.total()} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, name: str) -> int:
    """Assert that schema and rows match the named plain SQL statement, and return the row count."""
    columns, rows = run_sql(data_dir, build_plain_sql(name))
    assert actual.dtypes == columns, f"{actual.dtypes} is not {columns}"
    assert_same_rows(actual, rows)
    return len(rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[str, Future]:
    """Run a check for each selected job concurrently, since one small job leaves most cores idle."""
    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, name) for name in job_names}


def count_parquet_rows(directory: Path) -> int:
    """Count the rows in all Parquet part files under a directory."""
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def rows_shuffled(collected: DataFrame) -> int:
    """Count the shuffle records written for a collected DataFrame since its last checkpoints."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        children = node.children()
        records_written = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
        return records_written

    return count_shuffle_records(collected._jdf.queryExecution().executedPlan())


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )
