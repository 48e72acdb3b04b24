"""Streaming jobs for reconciliation requests, portal amendments and greeting posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, stack, to_date, when

from crossfoot.functions.amounts import TAX_HEADS
from crossfoot.operators.greetings import filter_delivered_posts
from crossfoot.operators.incremental import (
    adjust_totals,
    amended_lines,
    take_amendments,
)
from crossfoot.operators.reports import summarize_filings_by_period
from crossfoot.operators.serving import REQUEST_LOG, process_new_requests
from crossfoot.sources.store import Transaction, Store
from crossfoot.sources.tables import read_table
from crossfoot.sources.uploads import Uploads
from crossfoot.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    deduplicate_stream,
)

PORTAL_TOTALS = "portal_totals"
ORIGINAL_LINES = "original_portal_lines"
TOTALLED_AMENDMENTS = "totalled_amendments"
DAILY_GREETINGS = "daily_greetings"


def stream_reconcile_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run ``reconcile_uploads`` on each micro-batch of requests and return the request log."""
    job = StreamJob(REQUEST_LOG, data_dir, Store(spark, output_dir), pace)
    return job.run(
        job.read("ledger_uploads"),
        lambda txn, batch: process_new_requests(txn, Uploads.from_table(batch)),
    )


def stream_amended_portal_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain portal totals by company and return period as amendments arrive.

    The statement's amounts are stored once and never rewritten. A line's previous contribution to
    the totals comes from its previous amendment if it has one, and otherwise from the original.
    """
    job = StreamJob(PORTAL_TOTALS, data_dir, Store(spark, output_dir), pace)
    key = ["gstin", "period"]
    line_columns = ["row_id", *key, "taxablevalue", *TAX_HEADS]
    if not job.store.has(job.name):
        with job.store.change() as txn:
            originals = read_table(spark, data_dir, "portal_statement").select(
                *line_columns
            )
            txn.replace(ORIGINAL_LINES, originals, txn.ranges(originals, "row_id"))
            totals = summarize_filings_by_period(txn.read(ORIGINAL_LINES))
            txn.replace(job.name, totals, txn.buckets(*key))

    def process_batch(txn: Transaction, amendments: DataFrame) -> None:
        txn.declare(TOTALLED_AMENDMENTS, amendments.schema, txn.buckets("row_id"))
        previous_amendments = txn.lookup(
            TOTALLED_AMENDMENTS, amendments.select("row_id")
        )
        latest_amendments = take_amendments(txn, TOTALLED_AMENDMENTS, amendments)
        superseded = previous_amendments.join(latest_amendments, "row_id", "left_semi")
        old_lines = (
            txn.lookup(ORIGINAL_LINES, latest_amendments.select("row_id"))
            .join(superseded, "row_id", "left_anti")
            .unionByName(amended_lines(superseded).select(*line_columns))
        )
        added = summarize_filings_by_period(amended_lines(latest_amendments))
        adjust_totals(
            txn, job.name, key, added, withdrawn=summarize_filings_by_period(old_lines)
        )

    return job.run(job.read("portal_amendments"), process_batch)


def stream_daily_greetings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily counts of greetings, active accounts and late-arriving greetings.

    Each post counts once, on the day it was posted, regardless of duplicate or late delivery.
    """
    job = StreamJob(DAILY_GREETINGS, data_dir, Store(spark, output_dir), pace)
    # Streaming does not support distinct aggregations, so unpivot posts and active accounts into
    # (kind, id) rows, deduplicate them and then count.
    post_kind = when(to_date("received_at") > col("day"), "late post").otherwise("post")
    events = filter_delivered_posts(job.read("greeting_posts")).select(
        "day",
        stack(lit(2), post_kind, "post_id", lit("account"), "account_id").alias(
            "kind", "id"
        ),
    )
    kind = col("kind")
    totals = (
        deduplicate_stream(events, events.columns)
        .groupBy("day")
        .agg(
            count_if(kind != "account").alias("greetings"),
            count_if(kind == "account").alias("accounts"),
            count_if(kind == "late post").alias("late_greetings"),
        )
    )
    return job.run(
        totals, lambda txn, batch: txn.upsert(job.name, batch.select("day"), batch)
    )
