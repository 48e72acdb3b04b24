"""An output directory of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes before it writes and commits one table at a time, so an interrupted
job can leave tables missing or inconsistent. Here every write goes to a new directory, and a small
manifest in ``_commits`` then lists the current directories. Nothing is changed in place or deleted.

Upserts are merge-on-read: each writes only its own rows and keys, as a numbered patch that readers
apply to the base table. Existing rows are rewritten only by ``Store.compact``.
"""

import copy
import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lit
from pyspark.sql.types import StructType

from crossfoot.sources.filesystem import Location
from crossfoot.sources.scratch import new_scratch_path

# Minimum number of partitions for a keyed table; defaults to one per cluster core.
BUCKETS_SETTING = "spark.crossfoot.buckets"

_PARTITION_COLUMN = "part"
# Placeholder for the bucket count in a partition expression; compaction scales it with table size.
_BUCKETS_KEY = "$buckets"
_BYTES_PER_BUCKET = 128 << 20
_ROWS_PER_RANGE = 4_000_000
_UNPARTITIONED = ""
_WRITE_PATH_PATTERN = re.compile(r"[^/]+/[0-9a-f]{32}")

_log = logging.getLogger(__name__)


class Snapshot:
    """A view of a store's tables as of one commit. Later commits do not affect reads."""

    def __init__(
        self, spark: SparkSession, path: str, tables: dict, notes: dict
    ) -> None:
        self.spark = spark
        self.path = path
        self.tables = tables
        # Small metadata values committed with the tables, such as a stream's last batch.
        self.notes = notes

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self.tables

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data directories of the table or the given partitions, excluding patches."""
        if not self.has(table):
            raise LookupError(
                f"{self.path} has no table {table!r}; it has {sorted(self.tables)}"
            )
        dirs_by_partition = self.tables[table]["folders"]
        selected = dirs_by_partition if partitions is None else partitions
        return [
            f"{self.path}/{rel_path}"
            for value in selected
            for rel_path in dirs_by_partition[value]
        ]

    def parts(self, table: str) -> list[str]:
        """Return the table's partition values that have data directories."""
        return list(self.tables[table]["folders"])

    def patches(self, table: str) -> list[str]:
        """Return the directories of the upsert patches that have not been compacted yet."""
        return [
            f"{self.path}/{rel_path}"
            for rel_path in self.tables[table].get("patches", ())
        ]

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, rows in other partitions may be omitted."""
        data_dirs = self.folders(table, partitions)
        patch_dirs = self.patches(table)
        schema = StructType.fromJson(self.tables[table]["schema"])
        if data_dirs:
            base_df = self.spark.read.schema(schema).parquet(*data_dirs)
        else:
            base_df = self.spark.createDataFrame([], schema).limit(0)
        if not patch_dirs:
            return base_df
        keys_df, upserts_df = self._read_patches(table)
        return (
            base_df.join(keys_df, keys_df.columns, "left_anti")
            .unionByName(upserts_df)
            .select(schema.names)
        )

    def lookup(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the given keys, pruning partitions that cannot contain them."""
        df = self.read(table, self._parts_with(table, keys_df))
        return df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)

    def _read_patches(self, table: str) -> tuple[DataFrame, DataFrame]:
        """Return the patches' delete keys, and the patch rows not superseded by a later patch."""
        metadata = self.tables[table]
        schema = StructType.fromJson(metadata["schema"])
        patch_schema = (
            StructType([*schema]).add("_patch", "integer").add("_is_row", "boolean")
        )
        patches_df = self.spark.read.schema(patch_schema).parquet(*self.patches(table))
        tombstones_df = patches_df.filter("NOT _is_row")
        latest_patch_df = tombstones_df.groupBy(*metadata["key"]).agg(
            F.max("_patch").alias("_last")
        )
        upserts_df = patches_df.filter("_is_row").join(
            latest_patch_df, metadata["key"], "left"
        )
        upserts_df = upserts_df.filter("_last IS NULL OR _last <= _patch")
        return tombstones_df.select(*metadata["key"]), upserts_df.select(schema.names)

    def _partition(self, table: str) -> str | None:
        metadata = self.tables[table]
        template = metadata["partition"]
        return template and template.replace(_BUCKETS_KEY, str(metadata.get("buckets")))

    def _parts_with(self, table: str, keys_df: DataFrame) -> list[str]:
        dirs_by_partition = self.tables[table]["folders"]
        partition = self._partition(table)
        if not dirs_by_partition or partition is None:
            return list(dirs_by_partition)
        partition_rows = keys_df.selectExpr(f"string({partition})").distinct().collect()
        return [value for (value,) in partition_rows if value in dirs_by_partition]


class Transaction(Snapshot):
    """A set of uncommitted writes. Reads through the transaction see its own writes.

    A table's ``partition`` is a SQL expression whose values must be valid directory names.
    """

    def buckets(self, *key_cols: str) -> str:
        """Return a hash partition expression whose bucket count scales with the table's size."""
        return f"pmod(xxhash64({', '.join(key_cols)}), {_BUCKETS_KEY})"

    def ranges(self, df: DataFrame, column: str) -> str:
        """Return an id range partition expression, so recent-row changes touch few partitions."""
        min_id, max_id, row_count = (
            df.agg(F.min(column), F.max(column), count("*")).fillna(0).first()
        )
        num_partitions = max(self._fewest_parts(), row_count // _ROWS_PER_RANGE)
        return f"pmod({column} div {(max_id - min_id) // num_partitions + 1}, {num_partitions})"

    def declare(
        self, table: str, schema: StructType, partition: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        metadata = {"schema": schema.jsonValue(), "partition": partition, "folders": {}}
        self.tables.setdefault(table, metadata | {"buckets": self._fewest_parts()})

    def append(self, table: str, df: DataFrame, partition: str | None = None) -> str:
        """Append rows to a new or existing table and return the directory written.

        Existing files are not modified. If the table has patches, the rows are written as an
        insert-only patch.
        """
        self.declare(table, df.schema, partition)
        if self.patches(table):
            return self._add_patch(
                table, df.select(*self.tables[table]["key"]).limit(0), df
            )
        return self._write(table, df)

    def replace(self, table: str, df: DataFrame, partition: str | None = None) -> str:
        """Overwrite the table with ``df`` and return the directory written."""
        self.drop(table)
        return self.append(table, df, partition)

    def drop(self, table: str) -> None:
        """Drop the table if it exists. Its data files are not deleted."""
        self.tables.pop(table, None)

    def upsert(self, table: str, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows matching the non-null keys in ``keys_df``, and insert ``df``.

        Every new row's key must be in ``keys_df``, and a table's key columns must not change.
        Existing rows are not read. A new table is bucketed by the key.
        """
        self.declare(table, df.schema, self.buckets(*keys_df.columns))
        if not self.parts(table) and not self.patches(table):
            self.append(table, df)
        elif not keys_df.isEmpty():
            self._add_patch(table, keys_df, df)

    def new_folder(self, name: str) -> tuple[str, Location]:
        """Return an unused directory as a store-relative path and an absolute ``Location``.

        Recording the relative path in ``notes`` marks the directory as in use.
        """
        rel_path = f"{name}/{uuid.uuid4().hex}"
        return rel_path, Location(self.spark, f"{self.path}/{rel_path}")

    def _add_patch(self, table: str, keys_df: DataFrame, df: DataFrame) -> str:
        metadata = self.tables[table]
        patch_dirs = metadata.setdefault("patches", [])
        tombstones_df = keys_df.withColumn("_is_row", lit(False))
        patch_df = self._conformed(table, df).withColumn("_is_row", lit(True))
        patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        rel_path, target = self.new_folder(table)
        patch_df.withColumn("_patch", lit(len(patch_dirs))).hint(
            "rebalance"
        ).write.parquet(str(target))
        patch_dirs.append(rel_path)
        metadata["key"] = keys_df.columns
        return str(target)

    def _fold(self, table: str) -> None:
        """Merge a table's patches into the partitions they affect."""
        if not self.patches(table):
            return
        keys_df, upserts_df = self._read_patches(table)
        self.tables[table]["patches"] = []
        partitions = self._parts_with(
            table, self.read(table).join(keys_df, keys_df.columns, "left_semi")
        )
        unchanged_df = self.read(table, partitions).join(
            keys_df, keys_df.columns, "left_anti"
        )
        self._rewrite(table, partitions, unchanged_df.unionByName(upserts_df))

    def _gather(self, table: str) -> None:
        """Compact each partition into one directory, and rebucket a table that is too large."""
        metadata = self.tables[table]
        partitions = [
            value
            for value, data_dirs in metadata["folders"].items()
            if len(data_dirs) > 1
        ]
        required_buckets = metadata.get("bytes", 0) // _BYTES_PER_BUCKET
        if (
            _BUCKETS_KEY in (metadata["partition"] or "")
            and required_buckets >= 2 * metadata["buckets"]
        ):
            metadata["buckets"], partitions = required_buckets, self.parts(table)
        if partitions:
            self._rewrite(table, partitions, self.read(table, partitions))

    def _rewrite(self, table: str, partitions: Iterable[str], df: DataFrame) -> None:
        """Drop the given partitions and append ``df``. The table must have no patches."""
        self._forget(table, partitions)
        self._write(table, df)

    def _write(self, table: str, df: DataFrame) -> str:
        metadata = self.tables[table]
        partition = self._partition(table)
        rel_path, target = self.new_folder(table)
        df = self._conformed(table, df)
        if partition is None:
            df.write.parquet(str(target))
            written_dirs = {_UNPARTITIONED: rel_path}
        else:
            # Rebalance to write few files per partition and to split skewed partitions.
            rebalanced_df = df.withColumn(_PARTITION_COLUMN, expr(partition)).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(str(target))
            dir_names = (
                name
                for name in target.children()
                if name.startswith(f"{_PARTITION_COLUMN}=")
            )
            written_dirs = {
                name.partition("=")[2]: f"{rel_path}/{name}" for name in dir_names
            }
        for value, partition_dir in written_dirs.items():
            metadata["folders"].setdefault(value, []).append(partition_dir)
        metadata["bytes"] = metadata.get("bytes", 0) + (
            target.size() if written_dirs else 0
        )
        return str(target)

    def _forget(self, table: str, partitions: Iterable[str]) -> None:
        """Drop partitions and prorate the table's size estimate, which only guides compaction."""
        metadata = self.tables[table]
        previous_count = len(metadata["folders"])
        for value in partitions:
            del metadata["folders"][value]
        metadata["bytes"] = (
            metadata.get("bytes", 0)
            * len(metadata["folders"])
            // max(previous_count, 1)
        )

    def _conformed(self, table: str, df: DataFrame) -> DataFrame:
        column_names = StructType.fromJson(self.tables[table]["schema"]).names
        return df.select(*(f"`{name.replace('`', '``')}`" for name in column_names))

    def _fewest_parts(self) -> int:
        default_parallelism = self.spark.sparkContext.defaultParallelism
        return int(self.spark.conf.get(BUCKETS_SETTING, str(default_parallelism)))


class Store(Snapshot):
    """An output directory, opened at its latest commit. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        root = Location(spark, path or new_scratch_path(spark, "output"))
        self._commits = root / "_commits"
        versions = (name.removesuffix(".json") for name in self._commits.children())
        self.version = max(
            (int(name) for name in versions if name.isdigit()), default=0
        )
        manifest = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        super().__init__(
            spark, str(root), manifest.get("tables", {}), manifest.get("notes", {})
        )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically, unless the block raises.

        The commit fails if another writer has committed since this store was opened.
        """
        txn = Transaction(
            self.spark, self.path, copy.deepcopy(self.tables), dict(self.notes)
        )
        yield txn
        if (txn.tables, txn.notes) != (self.tables, self.notes):
            manifest_json = json.dumps({"tables": txn.tables, "notes": txn.notes})
            self._commit_file(self.version + 1).create_text(manifest_json)
            self.version, self.tables, self.notes = (
                self.version + 1,
                txn.tables,
                txn.notes,
            )
            _log.info("committed version %d of %s", self.version, self.path)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction, and read it back."""
        with self.change() as txn:
            txn.replace(table, df)
        return self.read(table)

    def compact(self, table: str) -> None:
        """Merge a table's accumulated patches and data directories without changing its rows."""
        with self.change() as txn:
            txn._fold(table)
            txn._gather(table)

    def superseded_folders(self) -> list[str]:
        """Return the data directories that are unreferenced, including those from failed runs."""
        referenced_dirs = {
            rel_path.partition(f"/{_PARTITION_COLUMN}=")[0]
            for metadata in self.tables.values()
            for data_dirs in metadata["folders"].values()
            for rel_path in data_dirs
        }
        referenced_dirs.update(
            *(metadata.get("patches", ()) for metadata in self.tables.values())
        )
        referenced_dirs.update(self.notes.values())
        root = Location(self.spark, self.path)
        all_dirs = (
            f"{parent}/{name}"
            for parent in root.children()
            for name in (root / parent).children()
        )
        orphaned_dirs = (
            rel_path
            for rel_path in all_dirs
            if _WRITE_PATH_PATTERN.fullmatch(rel_path)
            and rel_path not in referenced_dirs
        )
        return [f"{self.path}/{rel_path}" for rel_path in sorted(orphaned_dirs)]

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:012d}.json"


def partition_location(write_dir: str, partition: str) -> Column:
    """Return each row's partition path under the directory returned by a write."""
    return concat(lit(f"{write_dir}/{_PARTITION_COLUMN}="), expr(partition))
