"""Jobs that expose individual reconciliation steps, for tracing how a line got its verdict."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.functions.amounts import TAX_HEADS
from crossfoot.operators import diagnostics, matching
from crossfoot.operators.cleaning import clean_lines, deduplicate, clean_and_rank_lines
from crossfoot.operators.diagnostics import compute_stage_metrics
from crossfoot.plans.inputs import compute_pooled_verdicts, read_lines

_LINE_KEY = ("Datasource", "row_id")
_COMPARISON_METRICS = ("ordinal", "own_tax", "other_tax", "difference", "hit")


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed invoice date and fiscal year for each line.

    Unparseable dates become null. Null dates and dates outside the known years get the year ``0``.
    """
    return clean_lines(read_lines(spark, data_dir)).select(
        *_LINE_KEY, "invoice_date", "FY"
    )


def normalize_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw invoice number and the normalized number used in stage 2."""
    return clean_lines(read_lines(spark, data_dir)).select(
        *_LINE_KEY, "invoiceno", "invoiceno_New1"
    )


def prepare_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines of both ledgers that are the input to stage 1.

    ``raw_tax`` is the exact sum of the tax heads. ``first_tax`` is the rounded amount used for
    matching, or 0 for duplicates (``dup_rank`` > 1), negative lines and lines with no invoice number.
    """
    invoice_cols = ("gstin", "ctinno", "invoiceno", "invoice_date", "FY")
    derived_cols = ("valid_id", "raw_tax", "dup_rank", "first_tax")
    prepared = clean_and_rank_lines(read_lines(spark, data_dir))
    return prepared.select(
        *_LINE_KEY, *invoice_cols, "taxablevalue", *TAX_HEADS, *derived_cols
    )


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's duplicate flag, the line it duplicates and its tax after deduplication.

    Detects both exact duplicates and invoices re-entered with a differently formatted number.
    """
    return deduplicate(read_lines(spark, data_dir)).select(
        *_LINE_KEY,
        "invoiceno_New1",
        "norm_rank",
        "is_duplicate",
        "duplicate_of",
        "totaltax"
    )


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage 1 metrics per line, keyed on counterparty and raw invoice number."""
    return compute_stage_metrics(
        read_lines(spark, data_dir), matching.EXACT, *_COMPARISON_METRICS
    )


def match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage 2 metrics per line, keyed on counterparty, normalized number and year."""
    return compute_stage_metrics(
        read_lines(spark, data_dir), matching.NORMALIZED, *_COMPARISON_METRICS
    )


def match_taxable_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage 3 metrics per line, keyed on counterparty, taxable value and year.

    This stage matches invoices whose numbers differ entirely. Lines matched in earlier stages are
    not ``eligible``.
    """
    lines = read_lines(spark, data_dir)
    return compute_stage_metrics(
        lines, matching.TAXABLE_VALUE, "eligible", *_COMPARISON_METRICS
    )


def match_counterparty_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage 4 metrics per line, keyed on counterparty and year.

    ``other_tax`` is fractional because lines that are not ``paired`` use a mean across years.
    """
    metric_cols = ("ordinal", "paired", "own_tax", "other_tax", "hit")
    return compute_stage_metrics(
        read_lines(spark, data_dir), matching.COUNTERPARTY_YEAR, *metric_cols
    )


def match_invoice_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage 5 metrics per line, keyed on counterparty, year and ``invoice_tax``.

    This stage matches invoices that differ in both number and value. Lines matched in stages 1 to 3
    are not ``eligible``.
    """
    lines = read_lines(spark, data_dir)
    return compute_stage_metrics(
        lines, matching.INVOICE_TOTAL, "invoice_tax", "eligible", *_COMPARISON_METRICS
    )


def counterpart_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flag per line and stage that distinguishes missing from mismatched counterparts."""
    return diagnostics.flag_counterparts(read_lines(spark, data_dir))


def match_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the match keys of the five stages, one row per stage.

    Many keys on only one side suggest the key is too strict; large or unbalanced groups suggest it
    is too loose.
    """
    return diagnostics.measure_key_overlap(read_lines(spark, data_dir))


def matched_line_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched line with the stage that matched it and its counterpart line.

    The counterpart is null if the line matched only as part of a group.
    """
    return diagnostics.get_match_evidence(read_lines(spark, data_dir))


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a funnel of valid lines across the five verdict tiers, one row per side and tier.

    Shows how much of the result depends on the lower-confidence tiers.
    """
    return diagnostics.build_tier_funnel(compute_pooled_verdicts(spark, data_dir))
