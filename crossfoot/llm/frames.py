"""Shared DataFrame helpers, all designed to tolerate heavily skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from crossfoot.sources.scratch import materialize
from crossfoot.sources.tables import require_columns

# A key is salted once its weight exceeds this fraction of a partition's capacity.
_SKEW_THRESHOLD = 0.25


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, replacing null texts with empty strings."""
    require_columns(docs, ("doc_id", "text"), "documents")
    return docs.select(*_document_key_columns(), _text_or_empty().alias("text"))


def add_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id, materializing the result so task retries cannot change the ids."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per join key.

    The lookup table is materialized first, so its actual size determines whether it is broadcast.
    If it is not, both sides get a new shuffle, the only plan shape in which adaptive query
    execution splits a hot key. Joining directly to an aggregate would leave that key in one task.
    """
    return df.join(
        materialize(lookup_df), key if isinstance(key, str) else list(key), how
    )


def deal_into_parts(
    df: DataFrame, key: Column, weight: Column, salt: Column, capacity: int
) -> tuple[DataFrame, int]:
    """Assign rows to partitions with a total weight of about ``capacity`` each.

    Rows with the same key share a partition, unless the key is skewed. Skewed keys are salted
    across as many partitions as their weight requires.

    Returns:
        The input with a zero-based ``part`` column added, and the number of partitions.
    """
    max_key_weight = capacity * _SKEW_THRESHOLD
    key_weights = df.groupBy(key.alias("_key")).agg(F.sum(weight).alias("_weight"))
    # Non-skewed keys are aggregated under a null key, which never matches in the join.
    skewed_key = when(col("_weight") > max_key_weight, col("_key")).alias("_key")
    weights = materialize(
        key_weights.groupBy(skewed_key).agg(F.sum("_weight").alias("_weight"))
    )
    total_weight = weights.agg(F.sum("_weight")).first()[0] or 0
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_weight / capacity),
    )
    salt_bucket = pmod(xxhash64(salt), ceil(col("_weight") / max_key_weight))
    partition_id = (
        pmod(xxhash64("_key", salt_bucket), lit(num_partitions))
        .cast("int")
        .alias("part")
    )
    with_weights = df.withColumn("_key", key).join(weights, "_key", "left")
    return with_weights.select(*df.columns, partition_id), num_partitions


def dedup_sort_key() -> Column:
    """Return the sort key that selects the row to keep in a duplicate group: by id, nulls last."""
    return struct(col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")


def select_unique_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per (``doc_id``, ``text_hash``) in ``keys_to_keep``."""
    deduplicated = _wrap_in_struct(docs).dropDuplicates(["identity"])
    return deduplicated.join(
        _select_document_keys(keys_to_keep), "identity", "left_semi"
    ).select("document.*")


def without(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``keys_to_drop`` on ``doc_id`` and ``text_hash``."""
    remaining = lookup(
        _wrap_in_struct(docs),
        _select_document_keys(keys_to_drop).distinct(),
        "identity",
        "left_anti",
    )
    return remaining.select("document.*")


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _document_key_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("long").alias("doc_id"), xxhash64(_text_or_empty()).alias(
        "text_hash"
    )


def _select_document_keys(df: DataFrame) -> DataFrame:
    """Select the join key as a struct, so that rows with a null id still match."""
    return df.select(struct("doc_id", "text_hash").alias("identity"))


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Add the join key and nest the input columns in a struct to avoid column name collisions."""
    return docs.select(
        struct(*_document_key_columns()).alias("identity"),
        struct("*").alias("document"),
    )
