"""Predict, at booking time, the probability that an invoice will be missing from the portal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from crossfoot.functions.identifiers import invoice_number_format
from crossfoot.models.logistic import fit_logistic_regression
from crossfoot.operators.cleaning import (
    clean_lines,
    deduplicate,
    standardize_portal,
    standardize_register,
)
from crossfoot.operators.groups import annotate, with_sql_columns
from crossfoot.sources.scratch import checkpoint

_INVOICE_KEY = ["ctinno", "invoiceno_New1", "FY"]

# Grouping keys for the target-encoded features, which capture each peer group's filing history.
_PEER_GROUP_KEYS = {
    "counterparty": ["ctinno"],
    "company": ["gstin"],
    "shape": ["shape"],
    "house_style": ["ctinno", "shape"],
}
# Prior weight, in invoices, that shrinks small peer groups toward the base rate.
_PRIOR_INVOICES = 10


def predict_unfiled(
    register_df: DataFrame,
    portal_df: DataFrame,
    training_years: Sequence[str],
    target_year: str,
) -> DataFrame:
    """Return the invoices booked in ``target_year`` with predicted ``risk`` and actual ``unfiled``.

    Features include the unfiled rate of each peer group and how common the invoice number's format
    is for the counterparty. The risk does not depend on portal lines outside the training years.
    """
    booked_df = (
        deduplicate(standardize_register(register_df))
        .filter("valid_id AND totaltax > 0")
        .filter(col("FY").isin(*training_years, target_year))
        .groupBy(*_INVOICE_KEY)
        .agg(
            F.sum("totaltax").alias("booked_tax"),
            F.min("gstin").alias("gstin"),
            invoice_number_format(F.min("invoiceno")).alias("shape"),
        )
    )
    portal_keys_df = (
        clean_lines(standardize_portal(portal_df)).select(*_INVOICE_KEY).distinct()
    )
    # Checkpoint to block predicate pushdown of the year filter, which would re-parse every date.
    filed_df = checkpoint(portal_keys_df).withColumn("filed", lit(True))
    is_unfiled = col("filed").isNull()
    label_cols = {
        "unfiled": is_unfiled,
        "known": when(col("FY").isin(*training_years), is_unfiled),
    }
    invoices_df = checkpoint(
        booked_df.join(filed_df, _INVOICE_KEY, "left").withColumns(label_cols)
    )

    labeled_count, unfiled_count = invoices_df.agg(
        count("known"), count_if("known")
    ).first()
    base_rate = (unfiled_count + 1) / (labeled_count + 2)
    features = {
        "size": "ln(booked_tax)",
        "usual_shape": "ln(house_style_booked / counterparty_booked)",
        "few_invoices": "1 / counterparty_booked",
    }
    for peer_group, group_key in _PEER_GROUP_KEYS.items():
        count_exprs = {
            "booked": "count(1)",
            "known": "count(known)",
            "missed": "count_if(known)",
        }
        agg_exprs = {
            f"{peer_group}_{metric}": sql for metric, sql in count_exprs.items()
        }
        invoices_df = checkpoint(annotate(invoices_df, group_key, **agg_exprs))
        features[f"{peer_group}_odds"] = _leave_one_out_log_odds(peer_group, base_rate)

    features_df = with_sql_columns(invoices_df, **features)
    risk = fit_logistic_regression(
        features_df.dropna(subset="known"), list(features), "known"
    )
    # Round away floating-point noise, which varies with task completion order.
    return features_df.filter(col("FY") == target_year).select(
        "ctinno",
        "invoiceno_New1",
        "booked_tax",
        "unfiled",
        F.round(risk, 6).alias("risk"),
    )


def _leave_one_out_log_odds(peer_group: str, base_rate: float) -> str:
    """Build SQL for the peer group's smoothed log-odds of an invoice being unfiled.

    The invoice's own label is excluded to prevent target leakage.
    """
    unfiled_sql = f"({peer_group}_missed - IF(known, 1, 0))"
    filed_sql = f"({peer_group}_known - {peer_group}_missed - IF(NOT known, 1, 0))"
    prior_unfiled = _PRIOR_INVOICES * base_rate
    return f"ln(({unfiled_sql} + {prior_unfiled}D) / ({filed_sql} + {_PRIOR_INVOICES - prior_unfiled}D))"
