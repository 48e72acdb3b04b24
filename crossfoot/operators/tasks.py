"""Apply Arrow UDFs to many small groups, for sequential logic that joins cannot express."""

import math
import sys
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from crossfoot.operators.groups import Key, task_rows

ArrowFunction = Callable[[pa.Table], pa.Table]

# A shuffle creates one block per map/reduce task pair, so cap the task count. Above this limit,
# multiple logical partitions share a task.
_MAX_TASKS = 1 << 14


def apply_to_group_batches(
    df: DataFrame, key: Key, func: ArrowFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to batches of whole groups, each batch holding about ``task_rows`` rows.

    Batching avoids the overhead of one call per group, which would far exceed the work itself. The
    caller must filter out hot keys first. ``df`` is read twice, so it should be a scan or a
    checkpoint.
    """
    spark = df.sparkSession
    num_batches = max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / task_rows(spark))
    )
    return apply_to_parts(
        df, pmod(xxhash64(*key), lit(num_batches)), num_batches, func, schema
    )


def apply_to_parts(
    df: DataFrame,
    partition_id: Column,
    num_partitions: int,
    func: ArrowFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each bounded-size logical partition, given a zero-based partition ID."""
    register_pickle_by_value(func)
    with_partition_id = df.withColumn("_part", partition_id.cast("int"))
    return group_parts(with_partition_id, "_part", num_partitions).applyInArrow(
        func, schema
    )


def group_parts(df: DataFrame, partition_col: str, num_partitions: int) -> GroupedData:
    """Group by a zero-based logical partition ID, distributing the partitions evenly across tasks.

    A task processes its logical partitions sequentially, so it only needs memory for one at a time.
    """
    return df.repartitionById(min(num_partitions, _MAX_TASKS), partition_col).groupBy(
        partition_col
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    added_columns_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each record batch. It must append the columns in ``added_columns_ddl``."""
    register_pickle_by_value(func)
    schema = StructType([*df.schema, *StructType.fromDDL(added_columns_ddl)])
    return df.mapInArrow(partial(map, func), schema)


def register_pickle_by_value(func: Callable) -> None:
    """Pickle the function's module by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
