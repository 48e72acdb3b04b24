"""Streaming jobs that maintain alerts, balances and summaries over the two ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnull, lit, when

from crossfoot.functions.sides import is_portal_line, is_register_line
from crossfoot.operators.cleaning import (
    EXACT_DUPLICATE_KEY,
    MATCHING_COLUMNS,
    clean_lines,
    aggregate_exact_duplicates,
    standardize_register,
    stack_ledgers,
)
from crossfoot.operators.incremental import adjust_totals, update_verdicts
from crossfoot.operators.invoices import AGREED, NO_TAX, compare_invoices
from crossfoot.operators.reports import summarize_tax_by_company
from crossfoot.rules import MISSING_PLACEHOLDER
from crossfoot.sources.scratch import materialize
from crossfoot.sources.store import Transaction, Store
from crossfoot.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

DUPLICATE_ALERTS = "duplicate_alerts"
OPEN_BALANCES = "open_balances"
LINE_COUNTS = "line_counts"
LIVE_SUMMARY = "live_summary"
UNFILED_ALERTS = "unfiled_alerts"
AWAITED_INVOICES = "awaited_invoices"

FILING_DEADLINE_DAYS = 60

_DEADLINE_SQL = f"booked_at + INTERVAL {FILING_DEADLINE_DAYS} DAYS"
_INVOICE_KEY = ["ctinno", "invoiceno"]
_DEDUP_KEY = ["ctinno", *EXACT_DUPLICATE_KEY]
_FILED_INVOICE_KEY = ["gstin", "ctinno", "FY", "invoiceno_New1"]
_PORTAL_CLOCK = "portal_clock"


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of register lines that have been booked more than once.

    Emits one row per group of exact duplicates, as soon as the second occurrence arrives.
    """
    job = StreamJob(DUPLICATE_ALERTS, data_dir, Store(spark, output_dir), pace)
    key = ["ctinno", "invoiceno", "FY", "taxablevalue", "raw_tax"]
    alerts = (
        clean_lines(standardize_register(job.read("purchase_register")))
        .groupBy(*key)
        .agg(
            F.min("row_id").alias("original_row_id"),
            F.max("row_id").alias("last_row_id"),
            (count("*") - 1).alias("copies"),
        )
        .filter(col("copies") > 0)
    )
    return job.run(
        alerts, lambda change, batch: change.upsert(job.name, batch.select(*key), batch)
    )


def stream_invoice_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the ``invoice_comparison`` rows that are out of balance.

    An invoice is deleted once both sides agree, and reinserted if a later line causes a mismatch.
    """
    job = StreamJob(OPEN_BALANCES, data_dir, Store(spark, output_dir), pace)
    return job.run(_read_cleaned_stream(job).select(*_DEDUP_KEY), _update_balances)


def stream_live_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each company's verdicts and its tax totals by verdict and year.

    A new line can change the verdicts of earlier lines, so each micro-batch reconciles the
    affected counterparties again and replaces their previous contribution to the totals.
    """
    job = StreamJob(LIVE_SUMMARY, data_dir, Store(spark, output_dir), pace)

    def process_batch(change: Transaction, new_lines: DataFrame) -> None:
        before, after = update_verdicts(change, new_lines, scope=["gstin"])
        key = ["gstin", "Final_Remarks", "FY"]
        adjust_totals(
            change,
            job.name,
            key,
            summarize_tax_by_company(after),
            summarize_tax_by_company(before),
        )

    return job.run(_read_cleaned_stream(job).select(*MATCHING_COLUMNS), process_batch)


def stream_unfiled_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of booked invoices that missed the 60-day portal filing deadline.

    Deadlines are checked against the latest portal timestamp instead of the wall clock, so a
    lagging feed raises no false alerts. An out-of-order line can update or retract an alert.
    """
    job = StreamJob(UNFILED_ALERTS, data_dir, Store(spark, output_dir), pace)
    is_tracked = (
        col("valid_id")
        & (col("invoiceno") != MISSING_PLACEHOLDER)
        & (col("raw_tax") > 0)
    )
    booked_at, filed_at = (
        when(is_side, col("loaded_at"))
        for is_side in (is_register_line(), is_portal_line())
    )
    invoice_timestamps = (
        _read_cleaned_stream(job)
        # Untracked lines still advance the portal clock, so group them under a null key.
        .groupBy(
            *(when(is_tracked, col(name)).alias(name) for name in _FILED_INVOICE_KEY)
        ).agg(
            F.min(booked_at).alias("booked_at"),
            F.min(filed_at).alias("filed_at"),
            F.max(filed_at).alias(_PORTAL_CLOCK),
        )
    )
    return job.run(invoice_timestamps, _update_unfiled_alerts)


def _read_cleaned_stream(job: StreamJob) -> DataFrame:
    register = job.read("purchase_register")
    portal = job.read("portal_statement")
    return clean_lines(stack_ledgers(register, portal, keep=["loaded_at"]))


def _update_balances(change: Transaction, lines: DataFrame) -> None:
    """Merge new lines into the stored duplicate counts and recompute the affected balances."""
    batch_counts = materialize(aggregate_exact_duplicates(lines))
    invoice_keys = materialize(batch_counts.select(*_INVOICE_KEY).distinct())
    change.declare(LINE_COUNTS, batch_counts.schema, change.buckets(*_INVOICE_KEY))
    merged_counts = materialize(
        change.lookup(LINE_COUNTS, invoice_keys)
        .unionByName(
            batch_counts.withColumn("changed", lit(True)), allowMissingColumns=True
        )
        .groupBy(*_DEDUP_KEY, "first_tax")
        .agg(F.sum("lines").alias("lines"), F.max("changed").alias("changed"))
    )
    change.upsert(
        LINE_COUNTS, batch_counts.select(*_DEDUP_KEY), merged_counts.filter("changed")
    )
    open_balances = compare_invoices(merged_counts).filter(
        ~col("status").isin(AGREED, NO_TAX)
    )
    change.upsert(OPEN_BALANCES, invoice_keys, open_balances)


def _update_unfiled_alerts(change: Transaction, sightings: DataFrame) -> None:
    """Update the alert status of invoices with new lines and pending invoices past the deadline."""
    previous_clock = change.notes.get(_PORTAL_CLOCK)
    previous_ts = lit(previous_clock).cast("timestamp_ntz")
    (current_clock,) = sightings.agg(
        greatest(F.max(_PORTAL_CLOCK), previous_ts).cast("string")
    ).first()
    change.notes[_PORTAL_CLOCK] = current_clock

    updated = sightings.drop(_PORTAL_CLOCK).dropna(subset=["ctinno", "booked_at"])
    change.declare(AWAITED_INVOICES, updated.schema, f"trunc({_DEADLINE_SQL}, 'month')")
    start_month, end_month = (
        f"{ts[:7]}-01" if ts else "" for ts in (previous_clock, current_clock)
    )
    due_partitions = [
        month
        for month in change.parts(AWAITED_INVOICES)
        if start_month <= month <= end_month
    ]
    is_overdue = lit(current_clock).cast("timestamp_ntz") > expr(_DEADLINE_SQL)
    overdue = change.read(AWAITED_INVOICES, due_partitions).filter(is_overdue)

    is_unfiled = col("filed_at").isNull()
    is_late = col("filed_at") > expr(_DEADLINE_SQL)
    status = when(is_late, "filed_late").when(is_unfiled & is_overdue, "overdue")
    affected = updated.unionByName(
        overdue.join(updated, _FILED_INVOICE_KEY, "left_anti")
    )
    with_status = materialize(affected.withColumn("status", status))
    invoice_keys = with_status.select(*_FILED_INVOICE_KEY)
    change.upsert(UNFILED_ALERTS, invoice_keys, with_status.dropna(subset="status"))
    change.upsert(
        AWAITED_INVOICES,
        invoice_keys,
        with_status.filter(is_unfiled & isnull("status")),
    )
