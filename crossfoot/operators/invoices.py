"""Invoice-level comparison of the ledgers, including mismatches hidden by matching totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sort_array,
    when,
    xxhash64,
)

from crossfoot.functions.amounts import (
    MONEY_TOTAL_TYPE,
    TAX_HEADS,
    sum_where,
    within_tolerance,
)
from crossfoot.functions.sides import (
    is_portal_line,
    is_register_line,
    signed_by_side,
    tax_by_side,
)
from crossfoot.operators.cleaning import aggregate_exact_duplicates
from crossfoot.rules import MISSING_PLACEHOLDER, TOLERANCE

AGREED = "agreed"
NO_TAX = "no_tax"

# Gives a quantile rank error of 1/10,000 and a standard error of 0.8% for distinct counts.
_QUANTILE_ACCURACY = 10_000
_SKETCH_BITS = 14


def compare_invoices(
    aggregated_lines: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Return each invoice's register and portal line counts and tax, with a ``status``.

    ``aggregated_lines`` must have a ``lines`` count and a ``first_tax`` column, as produced by
    ``aggregate_exact_duplicates``. Streaming DataFrames are also supported.
    """
    register_tax = col("register_tax")
    portal_tax = col("portal_tax")
    difference = col("difference")
    status = (
        when((register_tax == 0) & (portal_tax == 0), NO_TAX)
        .when(portal_tax == 0, "register_only")
        .when(register_tax == 0, "portal_only")
        .when(within_tolerance(difference, tolerance), AGREED)
        .otherwise(_higher_side(difference))
    )
    return (
        aggregated_lines.groupBy("ctinno", "invoiceno")
        .agg(
            sum_where(is_register_line(), "lines").alias("register_lines"),
            sum_where(is_portal_line(), "lines").alias("portal_lines"),
            *tax_by_side("first_tax"),
        )
        .withColumn("difference", register_tax - portal_tax)
        .withColumn("status", status)
    )


def sum_write_offs(comparison: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Sum the tax differences of agreed invoices per counterparty."""
    difference = col("difference")
    return (
        comparison.filter(col("status") == AGREED)
        .groupBy("ctinno")
        .agg(
            count("*").alias("agreed_invoices"),
            count_if(difference != 0).alias("differing_invoices"),
            sum_where(difference > 0, "difference").alias("register_surplus"),
            (-sum_where(difference < 0, "difference")).alias("portal_surplus"),
            F.sum(difference).alias("net_difference"),
        )
        .filter(col("differing_invoices") > 0)
        .withColumn(
            "beyond_tolerance", ~within_tolerance(col("net_difference"), tolerance)
        )
    )


def estimate_difference_quantiles(
    comparison: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the non-zero differences for invoices with tax on both sides."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        F.abs("difference"), probabilities, _QUANTILE_ACCURACY
    )
    return (
        comparison.filter("register_tax != 0 AND portal_tax != 0 AND difference != 0")
        .groupBy(_higher_side(col("difference")).alias("direction"))
        .agg(
            count("*").alias("invoices"),
            quantiles.alias("gap"),
            lit(list(percentiles)).alias("pct"),
        )
        .select("direction", "invoices", inline(arrays_zip("pct", "gap")))
        .select("direction", "pct", "invoices", "gap")
    )


def estimate_distinct(cleaned: DataFrame) -> DataFrame:
    """Count lines and estimate distinct counterparties and invoices per side, company and year.

    Rollup rows use the year ``all``. They merge the yearly HyperLogLog sketches, so the ledgers
    are scanned only once.
    """
    distinct_keys = {"counterparties": ["ctinno"], "invoices": ["ctinno", "invoiceno"]}
    sketches = (
        hll_sketch_agg(xxhash64(*key), _SKETCH_BITS).alias(name)
        for name, key in distinct_keys.items()
    )
    by_year = cleaned.groupBy("Datasource", "gstin", "FY")
    yearly_sketches = by_year.agg(count("*").alias("lines"), *sketches)
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_keys
    )
    return (
        yearly_sketches.withColumn("FY", explode(array("FY", lit("all"))))
        .groupBy("Datasource", "gstin", "FY")
        .agg(F.sum("lines").alias("lines"), *estimates)
    )


def find_year_mismatches(cleaned: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Find invoice numbers that have tax on both sides but different fiscal years."""

    def collect_years(side_filter: Column) -> Column:
        return array_join(sort_array(collect_set(when(side_filter, col("FY")))), ",")

    register_tax = col("register_tax")
    portal_tax = col("portal_tax")
    return (
        aggregate_exact_duplicates(cleaned.filter("valid_id"))
        .filter(col("first_tax") > 0)
        .groupBy("ctinno", "invoiceno")
        .agg(
            collect_years(is_register_line()).alias("register_years"),
            collect_years(is_portal_line()).alias("portal_years"),
            *tax_by_side("first_tax"),
        )
        .filter(
            (register_tax > 0)
            & (portal_tax > 0)
            & (col("register_years") != col("portal_years"))
        )
        .withColumn("agreed", within_tolerance(register_tax - portal_tax, tolerance))
    )


def find_company_mismatches(cleaned: DataFrame) -> DataFrame:
    """Find register invoices booked by multiple companies or filed for a different company."""
    invoice_key = ("ctinno", "invoiceno", "FY")
    has_valid_keys = (
        col("valid_id")
        & (col("gstin") != MISSING_PLACEHOLDER)
        & (col("invoiceno") != MISSING_PLACEHOLDER)
    )
    by_company = (
        cleaned.filter(has_valid_keys)
        .groupBy(*invoice_key, "gstin")
        .agg(
            F.sum(when(is_register_line(), col("raw_tax")))
            .cast(MONEY_TOTAL_TYPE)
            .alias("booked_tax"),
            bool_or(is_portal_line()).alias("filed"),
        )
    )
    # Each window partition has one row per company, regardless of the invoice's line count.
    invoice_window = Window.partitionBy(*invoice_key)
    portal_gstin = F.min(when(col("filed"), col("gstin"))).over(invoice_window)
    return by_company.select(
        *invoice_key,
        "gstin",
        count("booked_tax").over(invoice_window).alias("booking_companies"),
        (portal_gstin.isNotNull() & ~col("filed")).alias("filed_for_other"),
        portal_gstin.alias("portal_gstin"),
        "booked_tax",
    ).filter("booked_tax IS NOT NULL AND (booking_companies > 1 OR filed_for_other)")


def find_head_mismatches(
    ranked_lines: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Find invoices whose total tax matches but at least one of the three tax heads does not."""
    head_diffs = {
        f"{head}_gap": F.sum(signed_by_side(head)).cast(MONEY_TOTAL_TYPE)
        for head in TAX_HEADS
    }
    register_tax = col("register_tax")
    portal_tax = col("portal_tax")
    return (
        ranked_lines.filter("valid_id AND first_tax > 0")
        .groupBy("gstin", "ctinno", "invoiceno")
        .agg(
            *tax_by_side("first_tax"),
            *(diff.alias(name) for name, diff in head_diffs.items()),
        )
        .filter(
            (register_tax > 0)
            & (portal_tax > 0)
            & within_tolerance(register_tax - portal_tax, tolerance)
        )
        .filter(greatest(*map(F.abs, head_diffs)) > tolerance)
    )


def _higher_side(difference: Column) -> Column:
    return when(difference > 0, "register_higher").otherwise("portal_higher")
