"""Store one side's reachable subset sums in a DataFrame while they are too large for one task.

Ranges of sums are split at the boundaries of fixed-width bands. Each band holds a bounded number
of disjoint ranges, so a window partitioned by band can merge them regardless of skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from crossfoot.operators import subset_sums
from crossfoot.sources.scratch import materialize

Ranges = np.ndarray | DataFrame


class SpreadSums(subset_sums.Sums):
    """Distributed ``Sums`` that falls back to Spark when adding a lot exceeds ``MAX_RANGES``."""

    def __init__(
        self, spark: SparkSession, stock: dict, tolerance: int, limit: int
    ) -> None:
        self._spark = spark
        self._width = subset_sums.MAX_RANGES * (tolerance + 2)
        # Backtracking revisits every lot, so cache materialized results to avoid recomputing them.
        self._written: dict[int, DataFrame] = {}
        super().__init__(stock, tolerance, limit)

    def highest_shared(self, other: "SpreadSums") -> int:
        """Return the highest value covered by both sides."""
        if not any(isinstance(side._ranges, DataFrame) for side in (self, other)):
            return super().highest_shared(other)
        own_ranges = self._covered().withColumn("ours", lit(True))
        other_ranges = other._covered().withColumn("ours", lit(False))
        band_window = Window.partitionBy("band").orderBy("low")
        running_highs = (
            F.max(when(col("ours") == side, col("high")).otherwise(-1)).over(
                band_window
            )
            for side in (True, False)
        )
        combined = self._banded(own_ranges.unionByName(other_ranges)).withColumn(
            "top", least(*running_highs)
        )
        return combined.filter("top >= low").agg(F.max("top")).first()[0]

    def _add(self, ranges: Ranges, lot_index: int) -> Ranges:
        if lot_index not in self._written:
            if isinstance(ranges, np.ndarray):
                try:
                    return super()._add(ranges, lot_index)
                except subset_sums.TooManySumsError:
                    ranges = self._rows(ranges)
            self._written[lot_index] = materialize(
                self._extended(ranges, self._lots[lot_index][0])
            )
        ranges_df = self._written[lot_index]
        if ranges_df.count() > subset_sums.MAX_RANGES:
            return ranges_df
        return np.sort(
            [column.to_numpy() for column in ranges_df.toArrow().columns], axis=1
        )

    def _top_from(self, ranges: Ranges, point: int) -> int:
        if isinstance(ranges, np.ndarray):
            return super()._top_from(ranges, point)
        return ranges.filter(col("low") <= point).agg(F.max("high")).first()[0]

    def _extended(self, ranges: DataFrame, offset: int) -> DataFrame:
        """Union the ranges with a copy shifted by ``offset``, merging any that overlap or touch."""
        shifted = ranges.filter(col("low") <= self._limit - offset).withColumns(
            {bound: col(bound) + offset for bound in ("low", "high")}
        )
        band_window = Window.partitionBy("band").orderBy("low", "high")
        prev_max_high = F.max("high").over(
            band_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self._banded(ranges.unionByName(shifted))
            .withColumn("apart", col("low") > prev_max_high + 1)
            .withColumn("run", count_if("apart").over(band_window))
            .groupBy("band", "run")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .select("low", "high")
        )

    def _banded(self, ranges: DataFrame) -> DataFrame:
        bands = expr(f"sequence(low div {self._width}, high div {self._width})")
        band_start = col("band") * self._width
        return ranges.withColumn("band", explode(bands)).withColumns(
            {
                "low": greatest("low", band_start),
                "high": least("high", band_start + self._width - 1),
            }
        )

    def _covered(self) -> DataFrame:
        return self._rows(self._ranges).withColumn("high", col("high") + self._overhang)

    def _rows(self, ranges: Ranges) -> DataFrame:
        if isinstance(ranges, DataFrame):
            return ranges
        return self._spark.createDataFrame(
            pa.table({"low": ranges[0], "high": ranges[1]})
        )
