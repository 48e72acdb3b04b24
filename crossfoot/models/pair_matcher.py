"""Predict from reviewed pairs whether a register line and a portal line are the same invoice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_extract_all, struct

from crossfoot.functions.identifiers import alphanumeric_key
from crossfoot.models.logistic import fit_logistic_regression
from crossfoot.operators.cleaning import (
    clean_lines,
    standardize_portal,
    standardize_register,
)
from crossfoot.rules import MISSING_PLACEHOLDER, TOLERANCE
from crossfoot.sources.scratch import checkpoint

_SAME_NORMALIZED_NUMBER = "booked.invoiceno_New1 = filed.invoiceno_New1"
_SAME_COMPANY = "booked.gstin = filed.gstin"
_SAME_DAY = "booked.invoice_date = filed.invoice_date"

# Pairwise model features. An expression that evaluates to null is treated as 0.
_FEATURES = {
    "same_number": f"booked.number_key = filed.number_key AND booked.invoiceno != '{MISSING_PLACEHOLDER}'",
    "same_core": _SAME_NORMALIZED_NUMBER,
    "core_within_one_edit": "levenshtein(booked.invoiceno_New1, filed.invoiceno_New1, 1) >= 0",
    "core_within_two_edits": "levenshtein(booked.invoiceno_New1, filed.invoiceno_New1, 2) >= 0",
    "digits_contained": (
        "size(booked.digits) > 0 AND array_except(booked.digits, filed.digits) = array()"
    ),
    "same_counterparty": "booked.ctinno = filed.ctinno OR booked.name_key = filed.name_key",
    "same_company": _SAME_COMPANY,
    "same_year": "booked.FY = filed.FY",
    "same_day": _SAME_DAY,
    "days_apart": "log1p(abs(datediff(booked.invoice_date, filed.invoice_date)))",
    "undated": "booked.invoice_date IS NULL OR filed.invoice_date IS NULL",
    "same_value": "booked.taxablevalue = filed.taxablevalue",
    "same_tax": f"abs(booked.raw_tax - filed.raw_tax) <= {TOLERANCE}",
    "booked_as_one_line": (
        f"abs(booked.taxablevalue + booked.raw_tax - filed.invoice_value) <= {TOLERANCE}"
    ),
    "value_ratio": "abs(log1p(abs(booked.taxablevalue)) - log1p(abs(filed.taxablevalue)))",
    "same_core_and_company": f"{_SAME_NORMALIZED_NUMBER} AND {_SAME_COMPANY}",
    "same_day_and_company": f"{_SAME_DAY} AND {_SAME_COMPANY}",
}


def join_ledger_lines(
    pairs_df: DataFrame, register_df: DataFrame, portal_df: DataFrame
) -> DataFrame:
    """Join each pair to its cleaned ledger lines, as the structs ``booked`` and ``filed``.

    Pairs whose ``register_row_id`` or ``portal_row_id`` is missing from its ledger are dropped.
    """
    booked_df = _clean_referenced_lines(
        standardize_register(register_df, ["customer_name"]),
        pairs_df,
        "register_row_id",
    )
    portal_lines_df = standardize_portal(portal_df, ["customer_name", "invoice_value"])
    filed_df = _clean_referenced_lines(portal_lines_df, pairs_df, "portal_row_id")
    joined_df = pairs_df.join(
        booked_df.withColumnRenamed("line", "booked"), "register_row_id"
    )
    return joined_df.join(filed_df.withColumnRenamed("line", "filed"), "portal_row_id")


def predict_same_invoice(
    reviews_df: DataFrame,
    register_df: DataFrame,
    portal_df: DataFrame,
    is_holdout: Column,
) -> DataFrame:
    """Train on the labeled reviews outside the holdout set, then score the holdout set."""
    feature_exprs = (
        f"coalesce(double({sql}), 0) AS {name}" for name, sql in _FEATURES.items()
    )
    joined_df = join_ledger_lines(reviews_df, register_df, portal_df)
    features_df = checkpoint(joined_df.selectExpr(*reviews_df.columns, *feature_exprs))
    train_df = features_df.filter(~is_holdout & col("same_invoice").isNotNull())
    probability = fit_logistic_regression(train_df, list(_FEATURES), "same_invoice")
    return features_df.filter(is_holdout).select(
        "review_id",
        "register_row_id",
        "portal_row_id",
        "same_invoice",
        probability.alias("probability"),
        (probability >= 0.5).alias("predicted"),
    )


def _clean_referenced_lines(
    lines_df: DataFrame, pairs_df: DataFrame, id_col: str
) -> DataFrame:
    """Clean only the small subset of lines referenced by a pair, returning each as a struct."""
    referenced_df = lines_df.withColumnRenamed("row_id", id_col).join(
        pairs_df, id_col, "left_semi"
    )
    comparison_cols = {
        "number_key": alphanumeric_key(col("invoiceno")),
        "name_key": nullif(alphanumeric_key(col("customer_name")), lit("")),
        "digits": regexp_extract_all("invoiceno", lit(r"([1-9]\d*)")),
    }
    return (
        clean_lines(referenced_df)
        .withColumns(comparison_cols)
        .select(id_col, struct("*").alias("line"))
    )
