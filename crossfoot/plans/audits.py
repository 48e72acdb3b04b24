"""Data quality checks on the ledgers and audits of discrepancies that matching does not flag."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators import invoices, quality
from crossfoot.operators.cleaning import (
    clean_lines,
    deduplicate,
    aggregate_exact_duplicates,
    clean_and_rank_lines,
)
from crossfoot.operators.diagnostics import stratified_sample
from crossfoot.plans.inputs import compute_company_verdicts, read_lines
from crossfoot.sources.tables import read_table


def ledger_quality_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per side and company so they can be fixed upstream.

    Counts every issue, whereas a verdict reports only a line's first issue and cleaning replaces
    missing values with zeros.
    """
    return quality.count_quality_issues(read_lines(spark, data_dir))


def suppressed_tax_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between raw and reported tax totals per side and year.

    The four reasons for zeroing a line, plus rounding, sum exactly to the difference.
    """
    return quality.build_tax_bridge(deduplicate(read_lines(spark, data_dir)))


def normalization_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List normalized invoice numbers shared by several distinct raw numbers on one side.

    If these are separate invoices, deduplication removed ``struck_tax`` incorrectly.
    """
    return quality.find_normalization_collisions(
        deduplicate(read_lines(spark, data_dir))
    )


def portal_invoice_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List portal invoices whose amounts are internally inconsistent beyond the tolerance.

    Flags tax that does not match its rate, and stated invoice values that are missing, ambiguous or
    different from the sum of the lines.
    """
    return quality.find_inconsistent_filings(
        read_table(spark, data_dir, "portal_statement")
    )


def credit_note_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each negative line with the positive line it most likely offsets, if any.

    Reports include the positive line but not the negative one, so these pairs overstate tax.
    """
    return quality.offset_credit_notes(read_lines(spark, data_dir))


def invoice_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two sides by counterparty and raw invoice number only, one row per invoice.

    Much cheaper than a full reconciliation because it needs no sorting or later matching stages.
    """
    return invoices.compare_invoices(
        aggregate_exact_duplicates(clean_lines(read_lines(spark, data_dir)))
    )


def tolerance_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the differences accepted as within tolerance, per counterparty.

    Unbiased rounding errors cancel out. ``beyond_tolerance`` flags counterparties where they don't.
    """
    return invoices.sum_write_offs(invoice_comparison(spark, data_dir))


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of the invoice tax differences, for each direction.

    Shows what share of the differences falls within a given tolerance.
    """
    return invoices.estimate_difference_quantiles(invoice_comparison(spark, data_dir))


def approx_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counterparty and invoice counts per side, company and year.

    Useful as a cheap check before matching: a large gap between the sides suggests a missing file.
    """
    return invoices.estimate_distinct(clean_lines(read_lines(spark, data_dir)))


def cross_year_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoice numbers whose fiscal years differ between the two sides.

    Stage 1 ignores the year, so these can match even though the tax is claimed in the wrong year.
    """
    return invoices.find_year_mismatches(clean_lines(read_lines(spark, data_dir)))


def cross_company_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List booked invoices that appear to belong to another company.

    Either another company also booked the invoice, or the supplier filed it only for other
    companies.
    """
    return invoices.find_company_mismatches(clean_lines(read_lines(spark, data_dir)))


def tax_head_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices whose total tax matches but whose individual tax heads differ.

    Matching compares only the total, but each tax head is claimed separately.
    """
    return invoices.find_head_mismatches(
        clean_and_rank_lines(read_lines(spark, data_dir))
    )


def wrong_tax_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines that use a tax head that is invalid for the two parties' states.

    Identifies which side of a ``tax_head_mismatches`` row is incorrect.
    """
    lines = read_lines(spark, data_dir, keep=["placeofsupply", "invoicetype"])
    return quality.find_wrong_tax_heads(clean_lines(lines))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of five lines per company and verdict for manual review.

    The sample is deterministic. Use ``weight`` to extrapolate findings to all lines.
    """
    return stratified_sample(compute_company_verdicts(spark, data_dir))
