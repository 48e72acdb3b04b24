"""Read CSV files of any size as numbered records, and write reports as CSV.

Each record has ``record_no`` (0 for the header), ``raw_record`` and ``header_fields``, the number
of fields in its file's header.

Small files are read whole. Large files are read line by line, so they are split across many tasks.
A task cannot know whether its block starts inside a quoted field, so each block is first evaluated
for both initial quote states. The actual state is then resolved from one summary row per block.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from crossfoot.functions import csv_text
from crossfoot.sources.scratch import checkpoint, materialize

# Uncompressed files up to this many bytes are read whole.
WHOLE_FILE_SETTING = "spark.crossfoot.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 16 * 1024 * 1024
# Task startup costs more than reading a file this small, so batch them: at most 16 MB per task.
_TINY_FILE_BYTES = 64 * 1024
_TINY_FILES_PER_TASK = 256

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BLOCK_KEY = ["file", "block"]
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}


class CsvFiles:
    """Reader for the UTF-8 CSV files at a path, which may be a file, a directory or a glob."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._whole = spark.read.load(
            path, format="binaryFile", recursiveFileLookup=True
        )

    def names(self) -> DataFrame:
        """Return every ``file`` path from Spark's file listing, since a scan skips empty files."""
        jvm = self._spark._jvm
        paths = self._whole._jdf.inputFiles()
        path_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
        encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        paths_jdf = self._spark._jsparkSession.createDataset(path_seq, encoder).toDF()
        return DataFrame(paths_jdf, self._spark).toDF("file")

    def small_texts(self) -> DataFrame:
        """Return the ``file`` path and ``text`` of each file that is small enough to read whole.

        Spark estimates the cost of opening a file in megabytes, so it assigns only a few files to
        each task. Only partitions of tiny files are coalesced, because coalescing balances by
        count rather than size and would put too many larger files in one task.
        """

        def read_texts(condition: Column) -> DataFrame:
            return self._whole.filter(self._is_small() & condition).selectExpr(
                "_metadata.file_path AS file", "string(content) AS text"
            )

        is_tiny = col("_metadata.file_size") <= _TINY_FILE_BYTES
        min_partitions = math.ceil(
            len(self._whole._jdf.inputFiles()) / _TINY_FILES_PER_TASK
        )
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism, min_partitions
        )
        return read_texts(~is_tiny).union(read_texts(is_tiny).coalesce(num_partitions))

    def large_records(self) -> DataFrame:
        """Return the records of the files that are not read whole, with their ``file`` path."""
        if self._whole.filter(~self._is_small()).isEmpty():
            return split_texts_into_records(self.small_texts()).limit(0)
        lines_df = self._spark.read.text(
            self._path, lineSep="\n", recursiveFileLookup=True
        )
        return _assemble_records(lines_df.filter(~self._is_small()))

    def records(self) -> DataFrame:
        """Return all records with their ``file`` path."""
        return split_texts_into_records(self.small_texts()).unionByName(
            self.large_records()
        )

    def _is_small(self) -> Column:
        max_bytes = int(
            self._spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
        )
        is_uncompressed = col("_metadata.file_path").rlike(r"(?i)\.(csv|txt)$")
        return (col("_metadata.file_size") <= max_bytes) & is_uncompressed


def split_texts_into_records(files_df: DataFrame) -> DataFrame:
    """Explode the file contents in ``text`` into one row per record, keeping the other columns."""
    text = col("text")
    record_cols = posexplode(csv_text.split_records(text)).alias(
        "record_no", "raw_record"
    )
    with_field_count_df = files_df.withColumn(
        "header_fields", csv_text.count_fields(csv_text.extract_header(text))
    )
    records_df = with_field_count_df.select(
        *with_field_count_df.drop("text").columns, record_cols
    )
    return records_df.withColumn("record_no", col("record_no").cast("long"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, preserving surrounding whitespace, quotes and line breaks."""
    df.write.csv(path, **_WRITE_OPTIONS)


def write_csv_per_group(
    df: DataFrame, path: str, group_col: Column, sort_cols: list[Column]
) -> None:
    """Write one sorted CSV file per group, partitioning the output by ``group_col``."""
    partitioned_df = df.withColumn("part", group_col).repartition("part")
    writer = partitioned_df.sortWithinPartitions("part", *sort_cols).write.partitionBy(
        "part"
    )
    writer.option("maxRecordsPerFile", 0).csv(path, quoteAll=True, **_WRITE_OPTIONS)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read this module's CSV output as typed rows, adding ``file_location`` and ``record_no``."""
    records_df = CsvFiles(spark, path).records().filter(col("record_no") > 0)
    fields_df = records_df.withColumn(
        "fields", csv_text.split_fields(col("raw_record"))
    )
    typed_cols = (
        get("fields", index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    return fields_df.select(
        col("file").alias("file_location"), "record_no", *typed_cols
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    fragments_df = checkpoint(_find_record_fragments(lines_df))
    blocks_df = fragments_df.groupBy(*_BLOCK_KEY).agg(
        F.max("records_begun").alias("records")
    )
    running_total = F.sum("records").over(Window.partitionBy("file").orderBy("block"))
    offsets_df = blocks_df.select(
        *_BLOCK_KEY, (running_total - col("records")).alias("earlier_records")
    )

    record_no = col("earlier_records") + col("records_begun") - 1
    sorted_fragments = sort_array(collect_list(struct("block", "line", "piece")))[
        "piece"
    ]
    records_df = materialize(
        fragments_df.join(materialize(offsets_df), _BLOCK_KEY)
        .groupBy("file", record_no.alias("record_no"))
        .agg(array_join(sorted_fragments, "\n").alias("raw_record"))
    )
    headers_df = records_df.filter(col("record_no") == 0).select(
        "file", csv_text.count_fields(col("raw_record")).alias("header_fields")
    )
    return records_df.join(materialize(headers_df), "file")


def _find_record_fragments(lines_df: DataFrame) -> DataFrame:
    """Return the lines that belong to a record, with a running count of record starts per block."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line")
    text = col("value")
    end_state_cols = (
        csv_text.ends_inside_quotes(text, starts_inside).alias(f"from_{name}")
        for name, starts_inside in _INITIAL_QUOTE_STATES.items()
    )
    indexed_df = lines_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        text,
        csv_text.closes_quote(text).alias("closes"),
        *end_state_cols,
    )
    line_states_df = checkpoint(_track_quote_state(indexed_df, block_window))

    position = struct("block", "line")
    last_close = col("last_close")
    is_continuation = _select_by_initial_state("before") & coalesce(
        position <= last_close, lit(False)
    )
    has_continuation = _select_by_initial_state("after") & (position < last_close)
    return (
        line_states_df.join(
            materialize(_resolve_block_quote_states(line_states_df)), _BLOCK_KEY
        )
        .filter(is_continuation | ~csv_text.is_blank(text))
        .select(
            *_BLOCK_KEY,
            "line",
            count_if(~is_continuation).over(block_window).alias("records_begun"),
            when(has_continuation, text)
            .otherwise(regexp_replace(text, r"\r\z", ""))
            .alias("piece"),
        )
    )


def _track_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add columns for whether a quote is open before and after each row, for both initial states.

    ``from_outside`` and ``from_inside`` give a row's end state for each start state. A row thus
    preserves, toggles or sets the state, so the state at any row is the last value set, inverted
    once for every toggle since.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    is_flipped = count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1
    assigned_state = when(from_outside == from_inside, from_outside != col("flipped"))
    transitions_df = transitions_df.withColumn("flipped", is_flipped)
    transitions_df = transitions_df.withColumn(
        "last_set", last(assigned_state, ignorenulls=True).over(preceding_window)
    )
    state_cols = {}
    for name, starts_inside in _INITIAL_QUOTE_STATES.items():
        state_before = coalesce("last_set", lit(starts_inside)) != col("flipped")
        state_cols[f"before_{name}"] = state_before
        state_cols[f"after_{name}"] = when(state_before, from_inside).otherwise(
            from_outside
        )
    return transitions_df.withColumns(state_cols).drop(
        "from_outside", "from_inside", "flipped", "last_set"
    )


def _resolve_block_quote_states(line_states_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``began_inside``) and its file's ``last_close``.

    ``last_close`` is the position of the file's last closing quote. No quote is treated as open
    after it, so an unterminated quote cannot merge the rest of the file into one record.
    """
    blocks_df = line_states_df.groupBy(*_BLOCK_KEY).agg(
        *(
            max_by(f"after_{name}", "line").alias(f"from_{name}")
            for name in _INITIAL_QUOTE_STATES
        ),
        F.max(when(col("closes"), col("line"))).alias("line"),
    )
    close_position = when(col("line").isNotNull(), struct("block", "line"))
    file_window = Window.partitionBy("file")
    return _track_quote_state(blocks_df, file_window.orderBy("block")).select(
        *_BLOCK_KEY,
        col("before_outside").alias("began_inside"),
        F.max(close_position).over(file_window).alias("last_close"),
    )


def _select_by_initial_state(prefix: str) -> Column:
    return expr(f"IF(began_inside, {prefix}_inside, {prefix}_outside)")
