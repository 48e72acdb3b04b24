"""Skew-tolerant row numbers and per-group aggregates.

A window is the cheapest way to compute these, but it sorts each group in a single task, which
adaptive query execution (AQE) cannot split. ``apply_within_groups`` therefore estimates group sizes
first and runs a step on two paths. Regular groups use windows, while the few hot groups are
numbered by range partitioning and get their aggregates from a partial aggregation. Both paths
produce the same rows.
"""

import logging
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct, xxhash64

from crossfoot.sources.scratch import checkpoint

# Maximum rows of unsplit large groups per task. Up to this size, sorting is faster than splitting.
TASK_ROWS_SETTING = "spark.crossfoot.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Target rows per task for regular groups. A step may sort these rows a dozen times.
SORT_ROWS_SETTING = "spark.crossfoot.sortRows"
DEFAULT_SORT_ROWS = 80_000
# A shuffle creates one block per pair of tasks, so past this cap tasks get more rows instead.
_MAX_TASKS = 1 << 14

Key = Sequence[str]
Step = Callable[[DataFrame, "Groups"], DataFrame]

_WHOLE_GROUP_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
# Sampling this many rows from a group at the row limit estimates its size to about one percent.
_SIZE_ESTIMATE_ROWS = 10_000
# Groups below this fraction of the limit are small enough for hash partitioning to spread evenly.
_SMALL_GROUP_FRACTION = 1 / 16
# Extra partitions a shuffle may use if that separates large groups and avoids splitting them.
_SPARE_TASKS = 15

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowNumberSpec:
    """Name and SQL ordering expressions of a 1-based row number column within each group."""

    name: str
    order: Sequence[str] = ("row_id",)


@dataclass(frozen=True)
class Groups:
    """Groups that are each contained in one partition, so they only need a local sort."""

    key: tuple[str, ...]

    def annotate(
        self, df: DataFrame, row_number: RowNumberSpec | None = None, **aggregates: str
    ) -> DataFrame:
        """Add an optional row number and the group's SQL ``aggregates`` to each row."""
        window = f"PARTITION BY {', '.join(self.key)}"
        columns = {}
        if row_number:
            window += f" ORDER BY {', '.join(row_number.order)}"
            columns[row_number.name] = f"bigint(row_number() OVER ({window}))"
        columns |= {
            name: f"{sql} OVER ({window} {_WHOLE_GROUP_FRAME})"
            for name, sql in aggregates.items()
        }
        return with_sql_columns(df, **columns)

    def subdivide(self, df: DataFrame, subkey: Key, step: Step) -> DataFrame:
        """Run a step on the subgroups formed by extending the key with ``subkey``."""
        return step(df, Groups(_extend_key(self.key, subkey)))

    def pin(self, df: DataFrame) -> tuple[DataFrame, "Groups"]:
        """Prepare for several ``subdivide`` steps that only add columns.

        Callers should continue with the returned DataFrame and groups.
        """
        return df, self

    def gather(self, df: DataFrame, subkey: Key) -> tuple[DataFrame, "Groups"]:
        """Co-locate subgroups that have at most a few rows and so need no size estimation."""
        return df, Groups(_extend_key(self.key, subkey))


@dataclass(frozen=True)
class HotGroups(Groups):
    """A bounded number of skewed groups, each of which would push a task over ``limit`` rows.

    Subgroup sizes are estimated from a checkpoint. A ``pinned`` checkpoint is reused for any key
    whose columns it contains. Subgroup shuffles use the ``partitions`` count of the whole table.
    """

    limit: int
    partitions: int
    pinned: DataFrame | None = None

    def annotate(
        self, df: DataFrame, row_number: RowNumberSpec | None = None, **aggregates: str
    ) -> DataFrame:
        if row_number:
            df = number_rows(df, row_number, self.key)
        if not aggregates:
            return df
        keyed_df = _with_group_key(df, self.key)
        agg_exprs = (expr(sql).alias(name) for name, sql in aggregates.items())
        aggregated_df = keyed_df.groupBy("_group").agg(*agg_exprs)
        return keyed_df.join(broadcast(aggregated_df), "_group").drop("_group")

    def subdivide(self, df: DataFrame, subkey: Key, step: Step) -> DataFrame:
        key = _extend_key(self.key, subkey)
        if self.pinned is not None and set(key) <= set(self.pinned.columns):
            sizing_df = self.pinned
        else:
            df = sizing_df = checkpoint(df)
        subgroups, is_hot = _balance_partitions(
            sizing_df, HotGroups(key, self.limit, self.partitions)
        )
        if is_hot is None:
            return step(df.repartition(subgroups.partitions, *key), Groups(key))
        df = df if df is sizing_df else checkpoint(df)
        return _run_with_skew_split(df, is_hot, subgroups, step)

    def pin(self, df: DataFrame) -> tuple[DataFrame, Groups]:
        pinned_df = checkpoint(df)
        return pinned_df, replace(self, pinned=pinned_df)

    def gather(self, df: DataFrame, subkey: Key) -> tuple[DataFrame, Groups]:
        key = _extend_key(self.key, subkey)
        return df.repartition(self.partitions, *key), Groups(key)


def apply_within_groups(df: DataFrame, key: Key, step: Step) -> DataFrame:
    """Run a step on the groups of a key, shuffling regular groups only once for the whole step.

    The task count scales with the row count, which keeps memory per task stable. AQE would size
    partitions by compressed bytes, which greatly underestimates the memory a step's sorts need.
    In addition to its share of small groups, a task gets at most ``task_rows`` rows of large ones.

    ``df`` is read more than once, so it should be a scan or a checkpoint.
    """
    key, total = tuple(key), df.count()
    plan = _plan_partitions(df.sparkSession, key, total)
    plan, is_hot = _balance_partitions(df, plan) if total > plan.limit else (plan, None)
    if is_hot is not None:
        return _run_with_skew_split(df, is_hot, plan, step)
    if total <= _get_sort_rows(df.sparkSession):
        return step(df.repartition(*key), Groups(key))
    return step(df.repartition(plan.partitions, *key), Groups(key))


def annotate(
    df: DataFrame, key: Key, row_number: RowNumberSpec | None = None, **aggregates: str
) -> DataFrame:
    """Run ``Groups.annotate`` as the only step of ``apply_within_groups``."""
    return apply_within_groups(
        df,
        key,
        lambda subset_df, groups: groups.annotate(subset_df, row_number, **aggregates),
    )


def number_rows(df: DataFrame, row_number: RowNumberSpec, key: Key = ()) -> DataFrame:
    """Assign 1-based row numbers in parallel, over a whole table or within a few large groups.

    Rows are range-partitioned and sorted. Each partition numbers its own rows, offset by the row
    count of the preceding partitions.
    """
    sorted_df = _with_group_key(df.orderBy(*key, *map(expr, row_number.order)), key)
    # Checkpoint to fix the partition boundaries, so the offsets stay valid if a task is retried.
    indexed_df = checkpoint(
        with_sql_columns(
            sorted_df,
            _range="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )
    running_count_sql = "sum(_rows) OVER (PARTITION BY _group ORDER BY _range)"
    offsets_df = (
        indexed_df.groupBy("_group", "_range")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .selectExpr("_group", "_range", f"{running_count_sql} - _last AS _offset")
    )
    return indexed_df.join(broadcast(offsets_df), ["_group", "_range"]).select(
        *df.columns, expr(f"_place + _offset AS {row_number.name}")
    )


def number_by_row_id(
    df: DataFrame, source: DataFrame, name: str, last: Column
) -> DataFrame:
    """Sort an expensive DataFrame by ``row_id`` and number it from 1, without sampling or storing it.

    Range boundaries and sizes are computed from ``source`` instead. The number of ranges is capped
    at roughly the shuffle partition count, which bounds the data collected to the driver.

    Args:
        df: The DataFrame to number.
        source: A cheap DataFrame, such as a scan, with the same ``row_id`` and ``last`` per row.
        name: Name of the row number column to add.
        last: Non-null predicate for the rows that sort after all others.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, source.count() // task_rows(spark)
    )
    num_buckets = max(2, min(target_partitions, _get_shuffle_partitions(spark)) // 2)
    boundaries = source.approxQuantile(
        "row_id", [i / num_buckets for i in range(1, num_buckets)], 0.1 / num_buckets
    )
    splits = [-math.inf, *sorted(set(boundaries or [0.0])), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_id", outputCol="_range")

    def with_range_id(input_df: DataFrame) -> DataFrame:
        nulls_first_df = input_df.withColumn("_id", coalesce("row_id", lit(-math.inf)))
        range_id = col("_range").cast("int") + num_buckets * last.cast("int")
        return bucketizer.transform(nulls_first_df).select(
            *input_df.columns, range_id.alias("_range")
        )

    range_sizes = dict(with_range_id(source).groupBy("_range").count().collect())
    offsets = [
        0,
        *accumulate(
            range_sizes.get(range_id, 0) for range_id in range(2 * num_buckets)
        ),
    ]
    local_number = F.row_number().over(Window.partitionBy("_range").orderBy("row_id"))
    global_number = lit(np.array(offsets, np.int64))[col("_range")] + local_number
    return (
        with_range_id(df)
        .repartitionById(2 * num_buckets, "_range")
        .select(*df.columns, global_number.alias(name))
    )


def find_hot_groups(df: DataFrame, key: Key) -> Column | None:
    """Return a predicate for the rows in a key's hot groups, or ``None`` if there are none.

    A group is hot if it exceeds both ``task_rows`` and the average partition size. The number of
    hot groups is therefore roughly capped by the shuffle partition count or ``_MAX_TASKS``, which
    bounds the hashes collected to the driver.
    """
    total = df.count()
    limit = _plan_partitions(df.sparkSession, key, total).limit
    large_groups = _collect_large_groups(df, key, limit) if total > limit else []
    return _hot_key_predicate(
        key, [key_hash for size, key_hash, _ in large_groups if size > limit]
    )


def repartition_by_key(df: DataFrame, key: Key) -> DataFrame:
    """Repartition by key into the full shuffle partition count, ahead of expensive per-row work.

    AQE coalesces by input size, so it would put a small input in a single task even if a join is
    about to multiply its rows.
    """
    return df.repartition(_get_shuffle_partitions(df.sparkSession), *key)


def repartition_by_size(df: DataFrame, key: Key, total: int) -> DataFrame:
    """Repartition by a key with no hot groups, choosing the partition count from ``total`` rows.

    AQE never exceeds the session's shuffle partition count, however large each partition gets.
    """
    return df.repartition(
        _plan_partitions(df.sparkSession, key, total).partitions, *key
    )


def task_rows(spark: SparkSession) -> int:
    """Return the configured number of rows that a single task can safely process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def with_sql_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def _plan_partitions(spark: SparkSession, key: Key, total: int) -> HotGroups:
    memory_partitions = min(math.ceil(total / _get_sort_rows(spark)), _MAX_TASKS)
    max_partitions = max(memory_partitions, _get_shuffle_partitions(spark))
    limit = max(task_rows(spark), total // max_partitions)
    target_partitions = max(
        spark.sparkContext.defaultParallelism, total // limit, memory_partitions
    )
    return HotGroups(tuple(key), limit, min(target_partitions, max_partitions))


def _balance_partitions(
    df: DataFrame, groups: HotGroups
) -> tuple[HotGroups, Column | None]:
    """Choose the partition count with the fewest overflowing groups, and build their predicate.

    Each partition accepts its large groups, smallest first, for as long as they fit in the limit.
    """
    large_groups = _collect_large_groups(df, groups.key, groups.limit)

    def find_overflowing(partitions: int) -> list[int]:
        partition_sizes, overflowing = Counter(), []
        for size, key_hash, shuffle_hash in large_groups:
            partition_sizes[shuffle_hash % partitions] += size
            if partition_sizes[shuffle_hash % partitions] > groups.limit:
                overflowing.append(key_hash)
        return overflowing

    candidate_counts = range(groups.partitions, groups.partitions + _SPARE_TASKS + 1)
    best_count = min(
        candidate_counts, key=lambda partitions: len(find_overflowing(partitions))
    )
    return replace(groups, partitions=best_count), _hot_key_predicate(
        groups.key, find_overflowing(best_count)
    )


def _collect_large_groups(
    df: DataFrame, key: Key, limit: int
) -> list[tuple[float, int, int]]:
    """Return the size, key hash and shuffle hash of each large group, in ascending size order.

    There are only a few such groups per ``limit`` rows, which bounds what is collected and later
    broadcast. Sizes are estimated by sampling, since they affect the plan but not the result.
    """
    fraction = min(1.0, _SIZE_ESTIMATE_ROWS / limit)
    counts_df = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*key), F.hash(*key))
        .count()
    )
    large_groups = counts_df.filter(
        col("count") > limit * fraction * _SMALL_GROUP_FRACTION
    ).collect()
    return sorted(
        (count / fraction, key_hash, shuffle_hash)
        for key_hash, shuffle_hash, count in large_groups
    )


def _hot_key_predicate(key: Key, hot_hashes: list[int]) -> Column | None:
    _log.info("%d groups of (%s) do not fit in a task", len(hot_hashes), ", ".join(key))
    return xxhash64(*key).isin(hot_hashes) if hot_hashes else None


def _run_with_skew_split(
    df: DataFrame, is_hot: Column, groups: HotGroups, step: Step
) -> DataFrame:
    regular_df = df.filter(~is_hot).repartition(groups.partitions, *groups.key)
    hot_df = df.filter(is_hot)
    hot_result_df = step(hot_df, replace(groups, pinned=hot_df))
    return step(regular_df, Groups(groups.key)).unionByName(hot_result_df)


def _with_group_key(df: DataFrame, key: Key) -> DataFrame:
    """Add a ``_group`` struct as a null-safe join key. The constant field allows an empty key."""
    return df.withColumn("_group", struct(lit(0).alias("_all"), *key))


def _get_sort_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _extend_key(key: Key, subkey: Key) -> tuple[str, ...]:
    return tuple(dict.fromkeys((*key, *subkey)))
