"""Helpers for running vectorised functions on size-bounded text batches inside Spark tasks."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_BATCH_BYTES = 1 << 20
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64

TextBatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def register_pickle_by_value() -> None:
    """Serialise this package's code with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def estimate_text_bytes(texts: pa.Array) -> np.ndarray:
    """Return each text's size in bytes, including the per-row overhead."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of about ``batch_bytes``, without splitting any text."""
    batch_ids = np.cumsum(estimate_text_bytes(texts)) // batch_bytes
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield texts[start:end]


def apply_to_texts(
    batch_fn: TextBatchFunction, text: Column | str, schema_ddl: str
) -> Column:
    """Apply ``batch_fn`` as a struct UDF. It must return one array per field in ``schema_ddl``."""
    register_pickle_by_value()
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(list(batch_fn(batch)), schema=arrow_schema)
            for batch in iter_text_batches(texts)
        ]
        return pa.concat_batches(results).to_struct_array()

    return arrow_udf(process_batch, return_type)(coalesce(text, lit("")))


def cache_per_worker[Source, Built](
    spark: SparkSession, factory: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily builds ``factory(source)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create
