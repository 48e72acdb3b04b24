"""Jobs for upload requests, each with two CSV files, from validation through to reporting."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot import labels
from crossfoot.operators import uploads as operators
from crossfoot.operators.incremental import take_newer
from crossfoot.operators.reports import tax_by_year
from crossfoot.operators.serving import (
    REJECTED_REQUESTS,
    REQUEST_LOG,
    process_new_requests,
)
from crossfoot.rules import STANDARD, Rules
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.store import Store
from crossfoot.sources.tables import read_table
from crossfoot.sources.uploads import Uploads, archive_files, read_upload_files

CHECKED_REQUESTS = "checked_requests"
QUARANTINE = "quarantine"
CURRENT_REQUESTS = "current_requests"
CASE_SUMMARIES = "case_summaries"


def validate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that each request has both files and that their headers have the right field count.

    Columns are mapped by position, so any other count would misalign them. Returns one row per
    request, and also stores the rejected requests with their rejection reason.
    """
    checked_df = operators.check_requests(_read_uploads(spark, data_dir)).drop(
        "case_id", "submitted_at"
    )
    store = Store(spark, output_dir)
    with store.change() as txn:
        txn.replace(CHECKED_REQUESTS, checked_df)
        txn.replace(
            REJECTED_REQUESTS,
            operators.get_rejected_requests(txn.read(CHECKED_REQUESTS)),
        )
    return store.read(CHECKED_REQUESTS)


def scan_register_files(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive new register uploads as files, then parse all archived registers into typed rows.

    Returns one row per retained record. ``request_id`` and ``record_no`` identify its source file
    and its position in that file.
    """
    return _scan_files(spark, data_dir, archive_dir, labels.REGISTER)


def scan_portal_files(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive new portal uploads as files, then parse all archived statements into typed rows.

    Returns one row per retained record. ``request_id`` and ``record_no`` identify its source file
    and its position in that file.
    """
    return _scan_files(spark, data_dir, archive_dir, labels.PORTAL)


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the raw text of every uploaded record that could not be fully parsed.

    Parsing never fails on a malformed record, so this table is the only evidence of the data loss.
    ``kept`` indicates whether the rest of the record is still processed.
    """
    bad_records_df = operators.find_bad_records(_read_uploads(spark, data_dir))
    store = Store(spark, output_dir)
    with store.change() as txn:
        txn.replace(QUARANTINE, bad_records_df, txn.buckets("request_id"))
    return store.read(QUARANTINE)


def reconcile_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Reconcile each unprocessed request and generate its three reports.

    Rejected requests are stored with a reason. Returns ``Main_Output`` for all requests processed
    so far.
    """
    store = Store(spark, output_dir)
    with store.change() as txn:
        process_new_requests(txn, _read_uploads(spark, data_dir), rules)
    return store.read(labels.MAIN_OUTPUT)


def reconcile_files(
    spark: SparkSession,
    register_path: str,
    portal_path: str,
    output_dir: str,
    request_id: int | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Like ``reconcile_uploads``, for CSV files of any size. Returns the full request log.

    Each path is a directory or a glob of files named ``<request id>.csv``. If ``request_id`` is
    given, each path is a single file with any name.
    """
    uploads = Uploads.from_files(spark, register_path, portal_path, request_id)
    store = Store(spark, output_dir)
    with store.change() as txn:
        process_new_requests(txn, uploads, rules)
    return store.read(REQUEST_LOG)


def upsert_resubmitted_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each case's ``Summary``, keeping only that of its latest accepted request.

    Companies resubmit corrected files under the same case. A request is reconciled only if it is
    newer than the one already stored for its case.
    """
    uploads = _read_uploads(spark, data_dir)
    accepted_df = operators.validate_request_headers(uploads).filter(
        operators.is_accepted()
    )
    store = Store(spark, output_dir)
    with store.change() as txn:
        newer_df = take_newer(
            txn,
            CURRENT_REQUESTS,
            accepted_df,
            "case_id",
            ["submitted_at", "request_id"],
        )
        detail_df = operators.reconcile_requests(uploads.only(newer_df))
        summaries_df = tax_by_year(detail_df, scopes=newer_df.select("request_id"))
        case_summaries_df = summaries_df.join(newer_df, "request_id").select(
            "case_id", *summaries_df.columns
        )
        txn.upsert(CASE_SUMMARIES, newer_df.select("case_id"), case_summaries_df)
    return store.read(CASE_SUMMARIES)


def resubmission_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which discrepancies each resubmission resolved, left open or introduced.

    Returns one row per request and mismatched invoice, compared with the case's previous accepted
    request.
    """
    return operators.track_resubmissions(_read_uploads(spark, data_dir))


def _read_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    return Uploads.from_table(read_table(spark, data_dir, "ledger_uploads"))


def _scan_files(
    spark: SparkSession, data_dir: str, folder: str | None, side: str
) -> DataFrame:
    folder = folder or new_scratch_path(spark, "uploads")
    archive_files(read_table(spark, data_dir, "ledger_uploads"), side, folder)
    return operators.scan_ledger(read_upload_files(spark, folder, side), side)
