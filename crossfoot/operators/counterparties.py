"""How each counterparty and each company stands once the ledgers are reconciled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from crossfoot import labels
from crossfoot.functions.amounts import sum_where
from crossfoot.functions.dates import month_index, period_month_index
from crossfoot.functions.sides import (
    has_verdict,
    is_matched,
    is_register_line,
    tax_by_side,
)
from crossfoot.operators.cleaning import clean_lines, standardize_portal
from crossfoot.rules import MISSING_PLACEHOLDER
from crossfoot.sources.scratch import checkpoint

UNKNOWN_MONTH = "unknown"


def score_counterparties(verdicts: DataFrame) -> DataFrame:
    """Per valid counterparty, its lines by kind of verdict, its tax and its most frequent name.

    ``verdicts`` must carry ``customer_name``.
    """
    by_name = (
        verdicts.filter("valid_id")
        .groupBy("ctinno", "customer_name")
        .agg(
            count("*").alias("lines"),
            count_if(is_matched()).alias("matched_lines"),
            count_if(has_verdict(*labels.EXCESS)).alias("excess_lines"),
            count_if(has_verdict(labels.REGISTER_ONLY)).alias("register_only_lines"),
            count_if(has_verdict(labels.PORTAL_ONLY)).alias("portal_only_lines"),
            *tax_by_side("totaltax"),
        )
    )
    name = col("customer_name")
    most_frequent = min_by(name, when(name.isNotNull(), struct(-col("lines"), name)))
    figures = by_name.drop("ctinno", "customer_name").columns
    return (
        by_name.groupBy("ctinno")
        .agg(
            most_frequent.alias("counterparty_name"),
            *(F.sum(f).alias(f) for f in figures),
        )
        .withColumn("matched_share", col("matched_lines") / col("lines"))
    )


def rank_by_unfiled_tax(verdicts: DataFrame, top: int = 10) -> DataFrame:
    """Per company and year, the counterparties with the most booked tax that the portal lacks."""
    company_year = ["gstin", "FY"]
    unfiled = checkpoint(
        verdicts.filter(has_verdict(labels.REGISTER_ONLY))
        .groupBy(*company_year, "ctinno")
        .agg(
            F.sum("totaltax").alias("unfiled_tax"),
            count_distinct("invoiceno").alias("invoices"),
        )
    )
    # With the totals aggregated apart, the ranking can be cut before it shuffles.
    totals = unfiled.groupBy(*company_year).agg(F.sum("unfiled_tax").alias("total"))
    ranking = Window.partitionBy(*company_year).orderBy(desc("unfiled_tax"), "ctinno")
    return (
        unfiled.withColumn("place", row_number().over(ranking))
        .filter(col("place") <= top)
        .join(totals, company_year)
        .withColumn("share", col("unfiled_tax") / col("total"))
        .select(*company_year, "place", "ctinno", "unfiled_tax", "invoices", "share")
    )


def summarize_tax_by_month(verdicts: DataFrame) -> DataFrame:
    """Per company and invoice month, the tax booked, filed and confirmed, and the running gap."""
    month = coalesce(date_format("invoice_date", "yyyy-MM"), lit(UNKNOWN_MONTH))
    # The unknown month sorts after all others, so it never enters their running total.
    up_to_here = Window.partitionBy("gstin").orderBy("invoice_month")
    running_gap = F.sum(col("register_tax") - col("portal_tax")).over(up_to_here)
    return (
        verdicts.groupBy("gstin", month.alias("invoice_month"))
        .agg(
            *tax_by_side("totaltax"),
            sum_where(is_register_line() & is_matched(), "totaltax").alias(
                "confirmed_tax"
            ),
        )
        .withColumn("unconfirmed_tax", col("register_tax") - col("confirmed_tax"))
        .withColumn(
            "running_gap", when(col("invoice_month") != UNKNOWN_MONTH, running_gap)
        )
    )


def measure_filing_delays(portal: DataFrame) -> DataFrame:
    """Per counterparty, the calendar months from invoice date to the return that reports it."""
    lines = clean_lines(
        standardize_portal(portal, keep=["period", "counter_filing_status"])
    )
    delay = F.min(period_month_index(col("period"))) - month_index(
        F.min("invoice_date")
    )
    pending = bool_or(col("counter_filing_status").isin("N", "n"))
    return (
        lines.filter(col("valid_id") & (col("invoiceno") != MISSING_PLACEHOLDER))
        .groupBy("ctinno", "invoiceno", "FY")
        .agg(delay.alias("delay"), pending.alias("pending"))
        .groupBy("ctinno")
        .agg(
            count("*").alias("invoices"),
            count("delay").alias("timed_invoices"),
            count_if(col("delay") > 0).alias("late_invoices"),
            avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
            count_if("pending").alias("pending_invoices"),
        )
    )


def find_heavy_counterparties(lines: DataFrame, one_in: int = 200) -> DataFrame:
    """The counterparties that hold at least one in so many of a side's lines, counted exactly."""
    counts = lines.groupBy("Datasource", "ctinno").agg(count("*").alias("lines"))
    two_sides = lines.groupBy("Datasource").agg(count("*").alias("side_lines"))
    with_totals = counts.join(broadcast(two_sides), "Datasource")
    return with_totals.filter(col("lines") * one_in >= col("side_lines"))
