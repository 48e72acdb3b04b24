"""Jobs that resolve items left unmatched after the five matching stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from crossfoot.operators import open_invoices as operators
from crossfoot.operators.closest_pairs import assign_pairs
from crossfoot.operators.combinations import find_combinations
from crossfoot.operators.reviews import apply_reviews
from crossfoot.operators.settlement import settle_invoices
from crossfoot.plans.inputs import compute_company_verdicts, read_lines
from crossfoot.sources.scratch import materialize
from crossfoot.sources.tables import read_table


def open_invoice_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines that appear on only one side into invoices, with their tax and age.

    Age is measured as of the latest load date, so the result is deterministic for a given input.
    """
    lines = read_lines(spark, data_dir, keep=["loaded_at"])
    (last_load_date,) = lines.agg(to_date(F.max("loaded_at"))).first()
    invoices = operators.open_invoices(compute_company_verdicts(spark, data_dir))
    return operators.age_invoices(invoices, last_load_date)


def similar_number_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate pairs of open invoices whose serial numbers differ by at most one character.

    Returns one row per pair with the same parties and year, regardless of amount.
    """
    return operators.pair_by_number(_load_open_invoices(spark, data_dir))


def nearest_amount_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate pairs of open invoices with similar tax amounts and dates.

    Returns one row per pair with the same parties, tax within the tolerance and dates within 30
    days, regardless of invoice number.
    """
    return operators.rank_by_closeness(
        operators.pair_by_amount(_load_open_invoices(spark, data_dir))
    )


def assign_open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one-to-one matches from the number-based and amount-based candidate pairs.

    Prefers the smallest tax difference and breaks ties by the lowest IDs.
    """
    return assign_pairs(_load_open_invoices(spark, data_dir))


def combined_invoice_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two open invoices on one side that sum to an open invoice on the other.

    Detects invoices that were merged or split on only one side.
    """
    return find_combinations(_load_open_invoices(spark, data_dir))


def settle_many_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net open invoices in balanced sets of any size, aiming to minimize the remaining open tax.

    Returns one row per settled invoice. See ``settle_invoices`` for the columns and the algorithm.
    """
    return settle_invoices(
        operators.open_invoices(compute_company_verdicts(spark, data_dir))
    )


def deviation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unresolved lines into cases by shared invoice numbers, values and tax amounts.

    Lines in the same case may be related, so they should be assigned to the same reviewer.
    """
    return operators.cluster_deviations(compute_company_verdicts(spark, data_dir))


def apply_match_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the open invoices that accountants paired, and flag the matches that they rejected.

    Returns one row per line with its verdict unchanged. See ``apply_reviews`` for the outcomes.
    """
    return apply_reviews(
        read_lines(spark, data_dir), read_table(spark, data_dir, "match_reviews")
    )


def _load_open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        operators.open_invoices(compute_company_verdicts(spark, data_dir))
    )
