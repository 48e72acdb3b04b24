"""Validate upload requests, parse their CSV records into typed ledger lines, and reconcile them."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegerType, NumericType

from crossfoot import labels
from crossfoot.functions.amounts import parse_decimal, parse_integer, sum_where
from crossfoot.functions.csv_text import split_fields
from crossfoot.functions.dates import parse_invoice_date
from crossfoot.functions.sides import (
    is_matched,
    is_portal_line,
    is_register_line,
    tax_by_side,
)
from crossfoot.operators.cleaning import stack_ledgers
from crossfoot.operators.groups import RowNumberSpec, annotate, repartition_by_key
from crossfoot.operators.reconcile import reconcile
from crossfoot.operators.reports import DETAIL_COLUMNS
from crossfoot.rules import STANDARD, Rules
from crossfoot.sources.schemas import PORTAL_COLUMNS, REGISTER_COLUMNS
from crossfoot.sources.scratch import checkpoint, materialize
from crossfoot.sources.uploads import Uploads

ACCEPTED = "accepted"

_COLUMNS_BY_SIDE = {labels.REGISTER: REGISTER_COLUMNS, labels.PORTAL: PORTAL_COLUMNS}
_RESUBMISSION_KEY = ("case_id", "request_id", "previous_request_id")


def is_accepted() -> Column:
    """Return a predicate for requests that passed validation and can be reconciled."""
    return col("status") == ACCEPTED


def validate_request_headers(uploads: Uploads) -> DataFrame:
    """Add a ``status`` to each request based on the field counts of its two CSV headers."""
    requests = uploads.requests
    for side, count_col in (
        (labels.REGISTER, "register_fields"),
        (labels.PORTAL, "portal_fields"),
    ):
        field_counts = (
            uploads.files[side].headers().withColumnRenamed("header_fields", count_col)
        )
        requests = requests.join(field_counts, "request_id", "left")
    status = (
        when(col("register_fields").isNull(), "missing_register")
        .when(col("portal_fields").isNull(), "missing_portal")
        .when(col("register_fields") != len(REGISTER_COLUMNS), "bad_register_columns")
        .when(col("portal_fields") != len(PORTAL_COLUMNS), "bad_portal_columns")
        .otherwise(ACCEPTED)
    )
    return requests.select(*uploads.requests.columns, status.alias("status"))


def check_requests(uploads: Uploads) -> DataFrame:
    """Run ``validate_request_headers`` and add the data record counts of each request's files."""
    is_data = col("record_no") > 0
    counts = uploads.records.groupBy("request_id").agg(
        count_if(is_register_line() & is_data).alias("register_records"),
        count_if(is_portal_line() & is_data).alias("portal_records"),
    )
    requests = validate_request_headers(uploads).join(counts, "request_id", "left")
    return requests.fillna(0, ["register_records", "portal_records"])


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, each with its rejection ``reason``."""
    return requests.filter(~is_accepted()).select(
        "request_id", col("status").alias("reason")
    )


def scan_ledger(uploads: Uploads, side: str) -> DataFrame:
    """Parse one side's records into typed lines, skipping files with the wrong header field count.

    Fields are mapped to columns by position. Records with too many fields are dropped, and those
    with too few are padded with nulls. Empty or unparseable values become null.
    """
    columns = _COLUMNS_BY_SIDE[side]
    typed_cols = (
        _parse_field(_get_field(side, name), dtype).alias(name)
        for name, dtype in columns.items()
    )
    records = _with_fields(uploads, side).filter(array_size("fields") <= len(columns))
    return records.select("request_id", "record_no", *typed_cols)


def find_bad_records(uploads: Uploads) -> DataFrame:
    """Return the raw records that ``scan_ledger`` drops, pads or partly nulls, with a reason."""
    return reduce(
        DataFrame.union,
        (_bad_records_for_side(uploads, side) for side in _COLUMNS_BY_SIDE),
    )


def reconcile_requests(accepted_uploads: Uploads, rules: Rules = STANDARD) -> DataFrame:
    """Reconcile each request independently and return its detail report."""
    register, portal = (
        scan_ledger(accepted_uploads, side).withColumnRenamed("record_no", "row_id")
        for side in _COLUMNS_BY_SIDE
    )
    lines = checkpoint(stack_ledgers(register, portal, keep=["request_id"]))
    verdicts = reconcile(lines, rules, scope=["request_id"])
    return verdicts.select(
        "request_id", col("row_id").alias("record_no"), *DETAIL_COLUMNS
    )


def build_request_log(requests: DataFrame, detail: DataFrame) -> DataFrame:
    """Return one row per request with its status and summary metrics (null if rejected)."""
    metrics = detail.groupBy("request_id").agg(
        count_if(is_matched()).alias("matched_lines"),
        count_if(~is_matched()).alias("deviation_lines"),
        *tax_by_side("totaltax"),
    )
    metric_cols = (
        when(is_accepted(), coalesce(name, lit(0))).alias(name)
        for name in metrics.drop("request_id").columns
    )
    joined = requests.join(metrics, "request_id", "left")
    return joined.select("request_id", "case_id", "status", *metric_cols)


def track_resubmissions(uploads: Uploads) -> DataFrame:
    """Compare each accepted request's deviations with the previous accepted request in its case.

    Each item's status is ``new`` (deviates only now), ``remaining`` (deviates in both), ``cleared``
    (all its lines now match) or ``gone`` (absent from the current request).
    """
    accepted = materialize(validate_request_headers(uploads).filter(is_accepted()))
    submission_order = RowNumberSpec("place", ["submitted_at", "request_id"])
    ranked = materialize(annotate(accepted, ["case_id"], submission_order))
    previous = ranked.selectExpr(
        "case_id", "place + 1 AS place", f"request_id AS {_RESUBMISSION_KEY[2]}"
    )
    source_id = explode(array(*_RESUBMISSION_KEY[1:])).alias("source")
    request_pairs = materialize(
        ranked.join(previous, ["case_id", "place"]).select(
            *_RESUBMISSION_KEY, source_id
        )
    )

    paired_uploads = uploads.only(request_pairs.selectExpr("source AS request_id"))
    detail = reconcile_requests(paired_uploads).withColumnRenamed(
        "request_id", "source"
    )
    is_current = col("source") == col("request_id")
    deviation_filters = {
        "old": ~is_current & ~is_matched(),
        "new": is_current & ~is_matched(),
    }
    items = (
        detail.join(request_pairs, "source")
        .groupBy(*_RESUBMISSION_KEY, "Datasource", "ctinno", "invoiceno", "FY")
        .agg(
            *(
                count_if(condition).alias(f"{prefix}_lines")
                for prefix, condition in deviation_filters.items()
            ),
            *(
                sum_where(condition, "totaltax").alias(f"{prefix}_tax")
                for prefix, condition in deviation_filters.items()
            ),
            bool_or(is_current).alias("present"),
        )
    )
    status = (
        when(col("old_lines") == 0, "new")
        .when(col("new_lines") > 0, "remaining")
        .when(col("present"), "cleared")
        .otherwise("gone")
    )
    return (
        items.filter("old_lines + new_lines > 0")
        .withColumn("status", status)
        .drop("present")
    )


def _with_fields(uploads: Uploads, side: str) -> DataFrame:
    has_valid_header = col("header_fields") == len(_COLUMNS_BY_SIDE[side])
    records = (
        uploads.files[side].records().filter(has_valid_header & (col("record_no") > 0))
    )
    # Repartition before parsing so that one very large upload is not handled by a single task.
    records = repartition_by_key(records, ["request_id", "record_no"])
    return records.withColumn("fields", split_fields(col("raw_record")))


def _get_field(side: str, name: str) -> Column:
    return expr(f"nullif(get(fields, {list(_COLUMNS_BY_SIDE[side]).index(name)}), '')")


def _parse_field(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, DecimalType):
        return parse_decimal(text, dtype)
    return parse_integer(text) if isinstance(dtype, IntegerType) else text


def _bad_records_for_side(uploads: Uploads, side: str) -> DataFrame:
    columns = _COLUMNS_BY_SIDE[side]
    field_count = array_size("fields")
    bad_number_checks = (
        _get_field(side, name).isNotNull()
        & _parse_field(_get_field(side, name), dtype).isNull()
        for name, dtype in columns.items()
        if isinstance(dtype, NumericType)
    )
    raw_date = _get_field(side, "invoice_date")
    reason = (
        when(field_count > len(columns), "too_many_fields")
        .when(field_count < len(columns), "too_few_fields")
        .when(reduce(or_, bad_number_checks), "bad_number")
        .when(raw_date.isNotNull() & parse_invoice_date(raw_date).isNull(), "bad_date")
    )
    return _with_fields(uploads, side).select(
        "request_id",
        lit(side).alias("Datasource"),
        "record_no",
        # Drop null reasons with explode: predicate pushdown would re-split the record per field.
        explode(array_compact(array(reason))).alias("reason"),
        field_count.alias("field_count"),
        (field_count <= len(columns)).alias("kept"),
        "raw_record",
    )
