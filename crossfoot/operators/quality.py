"""Data quality checks for the effects of cleaning and for issues that verdicts do not expose."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    lpad,
    struct,
    when,
)

from crossfoot.functions.amounts import (
    MONEY_TOTAL_TYPE,
    TAX_HEADS,
    sum_where,
    total_tax,
    within_tolerance,
)
from crossfoot.functions.identifiers import state_code
from crossfoot.operators.cleaning import (
    clean_lines,
    standardize_portal,
    clean_and_rank_lines,
    rank_exact_copies,
)
from crossfoot.operators.groups import Groups, RowNumberSpec, apply_within_groups
from crossfoot.rules import MISSING_PLACEHOLDER, TOLERANCE


def count_quality_issues(lines: DataFrame) -> DataFrame:
    """Count the stacked lines with each issue, per side and company. A line may have several."""
    null_checks = {
        "missing_value": col("taxablevalue").isNull(),
        "missing_tax": coalesce(*TAX_HEADS).isNull(),
    }
    has_id = col("ctinno") != MISSING_PLACEHOLDER
    has_date = col("invoice_date").isNotNull()
    issue_conditions = {
        "missing_id": ~has_id,
        "bad_length_id": has_id & ~col("valid_id"),
        "missing_number": col("invoiceno") == MISSING_PLACEHOLDER,
        "no_date": ~has_date,
        "unknown_year": has_date & (col("FY") == MISSING_PLACEHOLDER),
        **{name: col(name) for name in null_checks},
        "negative_tax": col("raw_tax") < 0,
        "exact_duplicates": col("dup_rank") > 1,
    }
    counts = (
        count_if(condition).alias(name) for name, condition in issue_conditions.items()
    )
    # Flag nulls first, because cleaning fills them.
    ranked_lines = clean_and_rank_lines(lines.withColumns(null_checks))
    return ranked_lines.groupBy("Datasource", "gstin").agg(
        count("*").alias("lines"), *counts
    )


def build_tax_bridge(deduplicated: DataFrame) -> DataFrame:
    """Itemize the adjustments from ledger tax to reported tax per side and year, to the cent."""
    reasons = {
        "exact_duplicate_tax": col("dup_rank") > 1,
        "negative_tax": col("raw_tax") < 0,
        "missing_number_tax": col("invoiceno") == MISSING_PLACEHOLDER,
        "normalized_duplicate_tax": col("norm_rank") > 1,
        "rounding": lit(True),
    }
    with_reason = deduplicated.withColumns(
        {
            "reason": coalesce(
                *(when(condition, name) for name, condition in reasons.items())
            ),
            "unreported": col("raw_tax") - col("totaltax"),
        }
    )
    adjustments = {
        name: sum_where(col("reason") == name, "unreported") for name in reasons
    }
    return with_reason.groupBy("Datasource", "FY").agg(
        F.sum("raw_tax").cast(MONEY_TOTAL_TYPE).alias("ledger_tax"),
        *(
            amount.cast(MONEY_TOTAL_TYPE).alias(name)
            for name, amount in adjustments.items()
        ),
        F.sum("totaltax").alias("reported_tax"),
    )


def find_normalization_collisions(deduplicated: DataFrame) -> DataFrame:
    """Find raw invoice numbers that collide once normalized, and the tax zeroed as a result."""
    is_normalized_duplicate = (col("dup_rank") == 1) & (col("norm_rank") > 1)
    return (
        deduplicated.groupBy("Datasource", "ctinno", "FY", "invoiceno_New1")
        .agg(
            count_distinct("invoiceno").alias("raw_numbers"),
            F.min("invoiceno").alias("first_number"),
            F.max("invoiceno").alias("last_number"),
            count("*").alias("lines"),
            count_if(is_normalized_duplicate).alias("struck_lines"),
            sum_where(is_normalized_duplicate, "first_tax").alias("struck_tax"),
        )
        .filter(col("raw_numbers") > 1)
    )


def find_inconsistent_filings(
    portal: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Find portal invoices whose tax conflicts with the rate, or whose value with the line sum."""
    zero, percent_scale = lit(0), 100
    scaled_error = total_tax() * percent_scale - col("taxablevalue") * col("rate")
    check_columns = {
        "rate_error": ~within_tolerance(scaled_error, tolerance * percent_scale),
        "line_value": coalesce("taxablevalue", zero)
        + total_tax()
        + coalesce("cess", zero),
    }
    lines = standardize_portal(
        portal.withColumns(check_columns), keep=[*check_columns, "invoice_value"]
    )
    return (
        clean_and_rank_lines(lines.filter(col("invoiceno") != MISSING_PLACEHOLDER))
        .filter(col("dup_rank") == 1)
        .groupBy("gstin", "ctinno", "invoiceno", "FY")
        .agg(
            count("*").alias("lines"),
            count_if("rate_error").alias("rate_errors"),
            count_distinct("invoice_value").alias("stated_values"),
            (F.max("invoice_value") - F.sum("line_value"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("value_gap"),
        )
        .filter(
            (col("rate_errors") > 0)
            | (col("stated_values") != 1)
            | ~within_tolerance(col("value_gap"), tolerance)
        )
    )


def find_wrong_tax_heads(cleaned: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Find lines whose tax heads are inconsistent with the buyer's and supplier's states.

    Interstate supplies incur integrated tax; intrastate supplies incur equal central and state
    tax. A supply to a special economic zone counts as interstate. A missing ``placeofsupply``
    defaults to the buyer's state, which applies to every register line.
    """
    supply_state = when(
        col("placeofsupply").rlike(r"^\d\d?\z"), lpad("placeofsupply", 2, "0")
    )
    states_differ = coalesce(supply_state, state_code(col("gstin"))) != state_code(
        col("ctinno")
    )
    is_interstate = col("invoicetype").eqNullSafe("SEWP") | states_differ

    def build_issue(problem: str, amount: Column) -> Column:
        misplaced_amount = amount.cast("decimal(20,2)").alias("misplaced_tax")
        return struct(lit(problem).alias("problem"), misplaced_amount)

    issue = (
        when(
            is_interstate,
            build_issue("local_tax_across_states", F.abs("cgst") + F.abs("sgst")),
        )
        .when(
            col("igst") != 0, build_issue("integrated_tax_within_state", F.abs("igst"))
        )
        .otherwise(build_issue("unequal_halves", F.abs(col("cgst") - col("sgst"))))
    )
    return (
        cleaned.filter(is_interstate.isNotNull())
        .withColumn("found", issue)
        .select("Datasource", "row_id", "gstin", "ctinno", "invoiceno", "FY", "found.*")
        .filter(col("misplaced_tax") > tolerance)
    )


def offset_credit_notes(lines: DataFrame) -> DataFrame:
    """Pair the k-th negative line with the k-th positive line of the same parties and amounts."""
    match_key = ("Datasource", "gstin", "absolute_value", "absolute_tax")
    amount_columns = {
        "absolute_value": F.abs("taxablevalue"),
        "absolute_tax": F.abs("raw_tax"),
        "is_credit": col("raw_tax") < 0,
    }

    def add_row_number(df: DataFrame, same_sign_groups: Groups) -> DataFrame:
        return same_sign_groups.annotate(df, RowNumberSpec("turn"))

    def deduplicate_and_number(df: DataFrame, counterparty: Groups) -> DataFrame:
        deduplicated = rank_exact_copies(clean_lines(df), counterparty).filter(
            "valid_id AND dup_rank = 1 AND raw_tax != 0"
        )
        return counterparty.subdivide(
            deduplicated.withColumns(amount_columns),
            [*match_key, "is_credit"],
            add_row_number,
        )

    pair_window = Window.partitionBy("ctinno", *match_key, "turn").orderBy("is_credit")
    offset_columns = {
        f"offset_{name}": lag(name).over(pair_window)
        for name in ("row_id", "invoiceno")
    }
    return (
        apply_within_groups(lines, ["ctinno"], deduplicate_and_number)
        .withColumns(offset_columns)
        .filter("is_credit")
        .select(
            "Datasource",
            "row_id",
            "gstin",
            "ctinno",
            "invoiceno",
            "raw_tax",
            *offset_columns,
        )
    )
