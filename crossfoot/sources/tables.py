"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from crossfoot.sources.schemas import TABLES


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def require_columns(
    df: DataFrame, expected_cols: Iterable[str], input_name: str
) -> None:
    """Raise ``MissingColumnsError``, naming the input and the columns, if any are missing."""
    actual_cols = df.columns
    missing_cols = [name for name in expected_cols if name not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {missing_cols}; it has {actual_cols}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema, raising if a column is missing."""
    schema = TABLES[name]
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, schema.names, name)
    if df.schema == schema:
        return df
    return df.select(*(df[field.name].cast(field.dataType) for field in schema))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, ingesting new files as they arrive."""
    schema = TABLES[name]
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path, but accepts a glob matching a file or a directory.
    # By default it would also skip files more than a week older than the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
