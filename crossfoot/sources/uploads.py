"""Read reconciliation requests and their two CSV files from a table or from directories."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract

from crossfoot import labels
from crossfoot.functions import csv_text
from crossfoot.sources.csv_files import CsvFiles, split_texts_into_records
from crossfoot.sources.filesystem import Location
from crossfoot.sources.scratch import materialize

# The column of the uploads table that holds each side's file.
FILE_COLUMNS = {labels.REGISTER: "register_csv", labels.PORTAL: "portal_csv"}

_FOLDER_ID_PATTERN = r"/request_id=(-?\d+)/[^/]+$"
_FILENAME_ID_PATTERN = r"/(-?\d+)\.[^/]+$"


class UploadNamingError(ValueError):
    """Raised when uploaded file paths cannot be mapped one-to-one to request ids."""


@dataclass(frozen=True)
class LedgerFiles:
    """One side's files, keyed by ``request_id`` and split into records only on demand.

    Attributes:
        texts: The ``text`` of each file that is small enough for a single task.
        split: The records of the larger files, or None if the source cannot have any.
    """

    texts: DataFrame
    split: DataFrame | None = None

    def records(self) -> DataFrame:
        """Return records with ``record_no`` (header is 0), ``raw_record`` and ``header_fields``."""
        records = split_texts_into_records(self.texts)
        return records if self.split is None else records.unionByName(self.split)

    def headers(self) -> DataFrame:
        """Return ``header_fields`` for each file with a header, without splitting the file."""
        header = nullif(csv_text.extract_header(col("text")), lit(""))
        raw_headers = self.texts.select("request_id", header.alias("header"))
        field_count = csv_text.count_fields(col("header")).alias("header_fields")
        headers = raw_headers.select("request_id", field_count)
        if self.split is None:
            return headers
        return headers.union(self.split.filter("record_no = 0").select(headers.columns))

    def filtered(self, request_ids: DataFrame, how: str) -> "LedgerFiles":
        """Filter the files with a semi or anti join on ``request_id``."""
        split = (
            None
            if self.split is None
            else self.split.join(request_ids, "request_id", how)
        )
        return LedgerFiles(self.texts.join(request_ids, "request_id", how), split)


@dataclass(frozen=True)
class Uploads:
    """Reconciliation requests and their uploaded files.

    Attributes:
        requests: One row per request: ``request_id``, ``case_id`` and ``submitted_at``.
        files: The uploaded files, keyed by side.
    """

    requests: DataFrame
    files: Mapping[str, LedgerFiles]

    @property
    def records(self) -> DataFrame:
        """The records of all files, with the side in the ``Datasource`` column."""
        side_dfs = (
            files.records().withColumn("Datasource", lit(side))
            for side, files in self.files.items()
        )
        return reduce(DataFrame.unionByName, side_dfs)

    @classmethod
    def from_table(cls, uploads: DataFrame) -> "Uploads":
        """Build from a table that stores each request's two files as text columns."""
        files = {
            side: LedgerFiles(uploads.select("request_id", col(column).alias("text")))
            for side, column in FILE_COLUMNS.items()
        }
        return cls(uploads.select("request_id", "case_id", "submitted_at"), files)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        register_path: str,
        portal_path: str,
        request_id: int | None = None,
    ) -> "Uploads":
        """Read both paths with ``read_upload_files``, using ``request_id`` as the ``case_id``."""
        register = read_upload_files(spark, register_path, labels.REGISTER, request_id)
        portal = read_upload_files(spark, portal_path, labels.PORTAL, request_id)
        requests = register.requests.union(portal.requests).distinct()
        return cls(requests, {**register.files, **portal.files})

    def only(self, requests: DataFrame) -> "Uploads":
        """Keep only the given requests."""
        return self._filtered(requests, "left_semi")

    def without(self, requests: DataFrame) -> "Uploads":
        """Exclude the given requests."""
        return self._filtered(requests, "left_anti")

    def _filtered(self, requests: DataFrame, how: str) -> "Uploads":
        ids = requests.select("request_id")
        files = {
            side: side_files.filtered(ids, how)
            for side, side_files in self.files.items()
        }
        return Uploads(self.requests.join(ids, "request_id", how), files)


def read_upload_files(
    spark: SparkSession, path: str, side: str, request_id: int | None = None
) -> Uploads:
    """Read one side's files, each named ``<id>.csv`` or alone in a ``request_id=<id>`` directory.

    A single file may have any name if ``request_id`` is given. Records include a ``file`` column.
    """
    csv_files = CsvFiles(spark, path)
    id_col = (
        _request_id_from_path() if request_id is None else lit(request_id).cast("long")
    )
    files = csv_files.names().withColumn("request_id", id_col)
    _require_one_file_per_request(files)
    requests = files.selectExpr(
        "request_id",
        "request_id AS case_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS submitted_at",
    )
    texts = csv_files.small_texts().withColumn("request_id", id_col)
    large_records = csv_files.large_records().withColumn("request_id", id_col)
    return Uploads(requests, {side: LedgerFiles(texts, large_records)})


def archive_files(uploads: DataFrame, side: str, archive_dir: str) -> None:
    """Append one side's unarchived uploads, in the layout that ``read_upload_files`` expects."""
    files = uploads.select("request_id", FILE_COLUMNS[side]).dropna()
    spark = uploads.sparkSession
    if Location(spark, archive_dir).exists():
        archived = (
            CsvFiles(spark, archive_dir)
            .names()
            .select(_request_id_from_path().alias("request_id"))
        )
        missing = uploads.select("request_id").join(archived, "request_id", "left_anti")
        files = files.join(materialize(missing), "request_id", "left_semi")
    writer = files.repartition(
        spark.sparkContext.defaultParallelism, "request_id"
    ).write
    writer.partitionBy("request_id").mode("append").text(archive_dir)


def _request_id_from_path() -> Column:
    patterns = (_FOLDER_ID_PATTERN, _FILENAME_ID_PATTERN)
    return coalesce(
        *(regexp_extract("file", pattern, 1).try_cast("long") for pattern in patterns)
    )


def _require_one_file_per_request(files: DataFrame) -> None:
    file_counts = files.groupBy("request_id").agg(
        F.count("*").alias("files"), F.min("file")
    )
    invalid_row = file_counts.filter("request_id IS NULL OR files > 1").first()
    if invalid_row is not None:
        request_id, count, file = invalid_row
        if request_id is None:
            raise UploadNamingError(f"the name of {file} holds no request id")
        raise UploadNamingError(
            f"{count} files belong to request {request_id}, such as {file}"
        )
