"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crossfoot.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_written_in_scope: ContextVar[list[Location] | None] = ContextVar(
    "scratch_tables", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="crossfoot-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/crossfoot/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for results that are read repeatedly.

    Within a ``scratch_scope`` it is materialized instead, so that the scope can clean it up.
    """
    if _written_in_scope.get() is not None:
        return materialize(rows)
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Like ``checkpoint``, but backed by a Parquet table: slower to write, but better for joins.

    The planner knows the table's actual size, so it broadcasts the table exactly when it is small
    enough, and size estimates do not compound across loop iterations. The table is deleted when
    the enclosing ``scratch_scope`` exits, or otherwise when the application exits.

    Args:
        rows: The DataFrame to materialize.
        reader: The session used to read it back. Defaults to the session that computes it.
    """
    spark = reader or rows.sparkSession
    location = Location(spark, new_scratch_path(spark, "scratch"))
    rows.write.parquet(str(location))
    scoped_locations = _written_in_scope.get()
    if scoped_locations is None:
        location.delete_on_exit()
    else:
        scoped_locations.append(location)
    return spark.read.schema(rows.schema).parquet(str(location))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote within the block.

    Long-running applications need this to keep the scratch directory from filling up.
    """
    scoped_locations: list[Location] = []
    token = _written_in_scope.set(scoped_locations)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        for location in scoped_locations:
            location.delete()
