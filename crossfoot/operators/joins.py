"""A many-to-many join that salts skewed keys to distribute the work across tasks."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from crossfoot.operators.groups import Key, repartition_by_key, task_rows
from crossfoot.sources.scratch import materialize


def fan_out_join(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Inner-join two DataFrames whose output may be far larger than the inputs.

    Adaptive query execution only splits a key whose input is large. This join salts any key that
    would produce more than ``task_rows`` output rows: each row is hashed to one slice of its own
    side and replicated for every slice of the other side. Both inputs are read twice.
    """
    key = list(key)
    skewed_keys = materialize(_compute_skew_slices(left, right, key))
    if skewed_keys.isEmpty():
        return repartition_by_key(left, key).join(repartition_by_key(right, key), key)
    salted_key = [*key, "_left_slice", "_right_slice"]

    def salt_and_repartition(
        df: DataFrame, own_side: str, other_side: str
    ) -> DataFrame:
        own_slices, other_slices = (
            coalesce(f"_{side}_slices", lit(1)) for side in (own_side, other_side)
        )
        salted = df.join(skewed_keys, key, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), own_slices).alias(f"_{own_side}_slice"),
            explode(sequence(lit(0), other_slices - 1)).alias(f"_{other_side}_slice"),
        )
        return repartition_by_key(salted, salted_key)

    joined = salt_and_repartition(left, "left", "right").join(
        salt_and_repartition(right, "right", "left"), salted_key
    )
    return joined.drop("_left_slice", "_right_slice")


def _compute_skew_slices(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    max_task_rows = task_rows(left.sparkSession)
    all_keys = left.selectExpr(*key, "true AS is_left").union(
        right.selectExpr(*key, "false")
    )
    key_counts = all_keys.groupBy(*key).agg(
        count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
    )
    slice_counts = (
        ceil(col(side) / math.isqrt(max_task_rows)).alias(f"_{side}_slices")
        for side in ("left", "right")
    )
    return key_counts.filter(
        col("left").cast("double") * col("right") > max_task_rows
    ).select(*key, *slice_counts)
