"""Process reconciliation requests exactly once, producing three reports or a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crossfoot.operators.reports import build_all_reports
from crossfoot.operators.uploads import (
    is_accepted,
    validate_request_headers,
    build_request_log,
    reconcile_requests,
    get_rejected_requests,
)
from crossfoot.rules import STANDARD, Rules
from crossfoot.sources.scratch import checkpoint, materialize
from crossfoot.sources.store import Transaction, Snapshot
from crossfoot.sources.uploads import Uploads

REQUEST_LOG = "request_log"
REJECTED_REQUESTS = "rejected_requests"


def process_new_requests(
    transaction: Transaction, uploads: Uploads, rules: Rules = STANDARD
) -> None:
    """Validate and reconcile requests that are not yet in the log, and append their reports.

    The log and reports are committed atomically, so a logged request is always complete.
    """
    if transaction.has(REQUEST_LOG):
        new_requests = materialize(
            uploads.without(transaction.read(REQUEST_LOG)).requests
        )
        if new_requests.isEmpty():
            return
        uploads = uploads.only(new_requests)
    validated = materialize(validate_request_headers(uploads))
    rejected = materialize(get_rejected_requests(validated))
    reconciled = checkpoint(reconcile_requests(uploads.without(rejected), rules))
    accepted_ids = validated.filter(is_accepted()).select("request_id")
    for table, report in build_all_reports(reconciled, scopes=accepted_ids).items():
        transaction.append(table, report, transaction.buckets("request_id"))
    transaction.append(REJECTED_REQUESTS, rejected)
    transaction.append(REQUEST_LOG, build_request_log(validated, reconciled))


def read_request_rows(snapshot: Snapshot, table: str, request_id: int) -> DataFrame:
    """Return one request's rows from a stored report, scanning only the bucket that holds them."""
    lookup_key = snapshot.spark.range(1).select(
        lit(request_id).cast("long").alias("request_id")
    )
    return snapshot.lookup(table, lookup_key).filter(col("request_id") == request_id)
