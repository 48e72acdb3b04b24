"""Jobs for counterparty entity resolution, filing performance and company tax positions."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators import counterparties, credit, identity
from crossfoot.operators.cleaning import clean_lines
from crossfoot.operators.scenarios import simulate_id_repairs
from crossfoot.plans.inputs import (
    compute_company_verdicts,
    compute_pooled_verdicts,
    read_ledgers,
    read_lines,
)
from crossfoot.sources.tables import read_table


def counterparty_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate verdicts and tax per counterparty across all companies and years.

    A low ``matched_share`` indicates a supplier with recurring filing problems.
    """
    verdicts = compute_pooled_verdicts(spark, data_dir, keep=["customer_name"])
    return counterparties.score_counterparties(verdicts)


def top_unfiled_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten suppliers by unfiled tax for each company and year.

    Booked tax cannot be claimed unless it is filed on the portal, so these suppliers need follow-up.
    """
    return counterparties.rank_by_unfiled_tax(compute_company_verdicts(spark, data_dir))


def monthly_tax_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum booked tax, filed tax and matched booked tax per company and invoice month.

    A steadily growing ``running_gap`` indicates more than a timing difference.
    """
    return counterparties.summarize_tax_by_month(
        compute_company_verdicts(spark, data_dir)
    )


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each supplier's delay in months between invoice date and tax return.

    An unfiled invoice is less of a concern if the supplier usually files late.
    """
    return counterparties.measure_filing_delays(
        read_table(spark, data_dir, "portal_statement")
    )


def heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List counterparties that account for at least 0.5% of a side's lines.

    At that volume, matches by value or by year are prone to false positives.
    """
    return counterparties.find_heavy_counterparties(read_lines(spark, data_dir))


def tax_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known tax ID for each register tax ID that has no portal lines.

    The ID is part of every match key, so one typo prevents a line from matching at any stage.
    """
    return identity.suggest_tax_ids(*read_ledgers(spark, data_dir))


def tax_id_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines whose verdict or tax would change if the unambiguous ID repairs were applied.

    A repair is unambiguous if it is the only candidate or changes only case and punctuation.
    """
    unambiguous_repairs = tax_id_repairs(spark, data_dir).filter(
        "candidates = 1 OR edits = 0"
    )
    return simulate_id_repairs(read_lines(spark, data_dir), unambiguous_repairs)


def similar_counterparty_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match suppliers by name when their register tax ID is missing or malformed.

    Returns one row per register name, portal name and ID with a similarity of at least 0.7.
    """
    return identity.match_by_name(*read_ledgers(spark, data_dir))


def counterparty_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax IDs into firms by the firm code embedded in the ID and by identical names.

    Invoices booked under another branch's ID cause differences that net out in ``group_gap``.
    """
    return identity.group_by_firm(
        clean_lines(read_lines(spark, data_dir, keep=["customer_name"]))
    )


def claimable_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claimable tax credit per company and return period.

    The credit is the matched register tax, minus reverse-charged tax, tax for which the supplier
    has not yet filed a return, and filed credit notes.
    """
    return credit.compute_claimable_by_period(
        read_lines(spark, data_dir, keep=credit.FILING_COLUMNS)
    )
