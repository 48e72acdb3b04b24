"""Model training jobs. Predictive jobs score held-out rows and include the actual outcome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from crossfoot.models.forecast import forecast_counts
from crossfoot.models.number_rules import apply_rules, learn_rules
from crossfoot.models.pair_matcher import predict_same_invoice
from crossfoot.models.segments import segment_counterparties
from crossfoot.models.unfiled_risk import predict_unfiled
from crossfoot.models.unusual_invoices import score_unusual_invoices
from crossfoot.operators.cleaning import clean_lines
from crossfoot.operators.greetings import compute_daily_totals
from crossfoot.operators.reconcile import reconcile_cleaned
from crossfoot.operators.reports import detail_report
from crossfoot.plans.counterparties import counterparty_scorecard
from crossfoot.plans.inputs import compute_company_verdicts, read_ledgers, read_lines
from crossfoot.sources.scratch import checkpoint
from crossfoot.sources.tables import read_table


def learned_pair_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line pair classifier on accountant reviews and score a 20% holdout set.

    The split is by register line, so no register line is in both the training and holdout sets.
    """
    reviews = read_table(spark, data_dir, "match_reviews")
    is_held_out = col("register_row_id") % 5 == 0
    return predict_same_invoice(reviews, *read_ledgers(spark, data_dir), is_held_out)


def unfiled_risk_model(
    spark: SparkSession,
    data_dir: str,
    training_years: Sequence[str] = ("2017-18", "2018-19", "2019-20"),
    year: str = "2020-21",
) -> DataFrame:
    """Predict the probability that each invoice booked in ``year`` is never filed on the portal.

    The model trains on earlier years and scores from booking data alone, so suppliers can be
    reminded in time.
    """
    return predict_unfiled(*read_ledgers(spark, data_dir), training_years, year)


def counterparty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counterparties into five segments by scorecard, ordered from best to worst matched.

    This allows policies to be set per segment instead of for thousands of individual suppliers.
    """
    return segment_counterparties(counterparty_scorecard(spark, data_dir))


def unusual_invoice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by anomaly score relative to their counterparty's typical invoices.

    Helps detect incorrect or fraudulent invoices that pass matching because both sides agree.
    """
    return score_unusual_invoices(
        compute_company_verdicts(spark, data_dir, keep=["loaded_at"])
    )


def learn_number_cleanup_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn invoice number normalization rules for each counterparty from confirmed pairs.

    The built-in year tokens only cover years up to 2019. Returns one row per rule, with its
    supporting evidence and an example.
    """
    return learn_rules(
        read_table(spark, data_dir, "match_reviews"), *read_ledgers(spark, data_dir)
    )


def reconcile_with_learned_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with the learned normalization rules, falling back to the built-in year tokens."""
    rules = learn_number_cleanup_rules(spark, data_dir)
    cleaned = apply_rules(clean_lines(read_lines(spark, data_dir)), rules)
    return detail_report(reconcile_cleaned(checkpoint(cleaned)))


def count_forecast(
    spark: SparkSession, data_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Backtest the forecast on the log's last ``horizon_days`` days, training on all earlier data.

    Returns predicted and actual counts per account and logged day, to assess forecast accuracy.
    """
    daily_totals = checkpoint(
        compute_daily_totals(read_table(spark, data_dir, "count_log"))
    )
    (forecast_start,) = daily_totals.agg(
        date_sub(F.max("day"), horizon_days - 1)
    ).first()
    return forecast_counts(daily_totals, forecast_start)
