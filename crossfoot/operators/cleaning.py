"""Union, clean and deduplicate the lines of the two ledgers."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from crossfoot import labels
from crossfoot.functions.amounts import TAX_HEADS, round_to_unit, total_tax
from crossfoot.functions.dates import fiscal_year, parse_invoice_date
from crossfoot.functions.identifiers import is_valid_tax_id, normalize_invoice_number
from crossfoot.functions.sides import is_portal_line
from crossfoot.operators.groups import (
    Groups,
    Key,
    RowNumberSpec,
    with_sql_columns,
    apply_within_groups,
)
from crossfoot.rules import MISSING_PLACEHOLDER, STANDARD, Rules
from crossfoot.sources.schemas import PORTAL_COLUMNS, REGISTER_COLUMNS
from crossfoot.sources.tables import require_columns

# Deduplication keys, applied within each counterparty.
EXACT_DUPLICATE_KEY = (
    "invoiceno",
    "Datasource",
    "FY",
    "taxablevalue",
    "raw_tax",
    "rate",
)
NORMALIZED_DUPLICATE_KEY = (
    "invoiceno_New1",
    "FY",
    "Datasource",
    "taxablevalue",
    "first_tax",
    "rate",
)

# The columns needed to recompute a cleaned line's verdict.
MATCHING_COLUMNS = (
    "Datasource",
    "is_portal",
    "row_id",
    "gstin",
    "ctinno",
    "valid_id",
    "invoiceno",
    "invoiceno_New1",
    "FY",
    "taxablevalue",
    "raw_tax",
    "rate",
)


def standardize_register(register_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform the purchase register to the ``stack_ledgers`` schema. It has no tax rate."""
    require_columns(register_df, ["row_id", *REGISTER_COLUMNS], "the purchase register")
    null_rate_sql = f"CAST(NULL AS {PORTAL_COLUMNS['rate'].simpleString()})"
    return _standardize_ledger(register_df, labels.REGISTER, null_rate_sql, keep)


def standardize_portal(portal_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform the portal statement to the ``stack_ledgers`` schema."""
    require_columns(portal_df, ["row_id", *PORTAL_COLUMNS], "the portal statement")
    return _standardize_ledger(portal_df, labels.PORTAL, "rate", keep)


def stack_ledgers(
    register_df: DataFrame, portal_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union both ledgers, tagging each line with its ``Datasource`` and filling null keys.

    Args:
        register_df: The purchase register, with its schema columns and a ``row_id`` that is
            unique within the ledger and reflects file order.
        portal_df: The portal statement, with the same requirements.
        keep: Passthrough columns to retain in addition to those needed for matching. Portal-only
            columns are null on register lines.
    """
    booked_df = standardize_register(
        register_df, [name for name in keep if name in register_df.columns]
    )
    return standardize_portal(portal_df, keep).unionByName(
        booked_df, allowMissingColumns=True
    )


def clean_lines(lines_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Apply row-level cleaning to standardized ledger lines.

    Parses ``invoice_date``, fills null amounts with 0, rounds ``taxablevalue``, and adds
    ``FY``, ``valid_id``, the unrounded ``raw_tax`` and the normalized number ``invoiceno_New1``.
    """
    cleaned_df = lines_df.withColumns(_build_cleaning_expressions(rules))
    return cleaned_df.withColumn("FY", fiscal_year(col("invoice_date"), rules))


def clean_and_rank_lines(lines_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Clean standardized lines and rank exact duplicates; see ``rank_exact_copies``."""

    def clean_and_rank(df: DataFrame, invoice_groups: Groups) -> DataFrame:
        return rank_exact_copies(clean_lines(df, rules), invoice_groups)

    return apply_within_groups(lines_df, ["ctinno", "invoiceno"], clean_and_rank)


def deduplicate(lines_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Clean lines, flag duplicates and compute the final tax; see ``rank_normalized_duplicates``."""

    def clean_and_rank(df: DataFrame, counterparty_groups: Groups) -> DataFrame:
        cleaned_df, counterparty_groups = counterparty_groups.pin(
            clean_lines(df, rules)
        )
        return rank_normalized_duplicates(
            rank_exact_copies(cleaned_df, counterparty_groups), counterparty_groups
        )

    return apply_within_groups(lines_df, ["ctinno"], clean_and_rank)


def aggregate_exact_duplicates(cleaned_df: DataFrame) -> DataFrame:
    """Collapse each set of exact duplicates to one row with a ``lines`` count and ``first_tax``.

    Use this instead of ``clean_and_rank_lines`` when only totals are needed: it requires no sort,
    and duplicates are partially aggregated before the shuffle.
    """
    counts_df = cleaned_df.groupBy("ctinno", *EXACT_DUPLICATE_KEY).agg(
        count("*").alias("lines")
    )
    return counts_df.withColumn("first_tax", claimable_tax())


def claimable_tax() -> Column:
    """Return a cleaned line's rounded tax, or 0 if it is negative or the invoice number is missing."""
    is_claimable = expr(f"raw_tax > 0 AND invoiceno != '{MISSING_PLACEHOLDER}'")
    return when(is_claimable, round_to_unit(col("raw_tax"))).otherwise(0)


def rank_exact_copies(cleaned_df: DataFrame, counterparty_groups: Groups) -> DataFrame:
    """Rank exact duplicates, comparing raw invoice numbers.

    Adds ``dup_rank``, ``dup_original`` (the row id of the first occurrence) and ``first_tax``
    (the claimable tax on the first occurrence and 0 on the others).
    """
    ranked_df = _rank_duplicates(
        cleaned_df, counterparty_groups, EXACT_DUPLICATE_KEY, "dup_rank", "dup_original"
    )
    first_tax = when(expr("dup_rank = 1"), claimable_tax()).otherwise(0)
    return ranked_df.withColumn("first_tax", first_tax)


def rank_normalized_duplicates(
    lines_df: DataFrame, counterparty_groups: Groups
) -> DataFrame:
    """Rank duplicates by normalized invoice number. Must run after ``rank_exact_copies``.

    Adds ``norm_rank``, ``is_duplicate``, ``duplicate_of`` (the original's row id) and
    ``totaltax`` (the final reported tax).
    """
    ranked_df = _rank_duplicates(
        lines_df,
        counterparty_groups,
        NORMALIZED_DUPLICATE_KEY,
        "norm_rank",
        "norm_original",
    )
    return with_sql_columns(
        ranked_df,
        is_duplicate="dup_rank > 1 OR norm_rank > 1",
        duplicate_of="IF(dup_rank > 1, dup_original, IF(norm_rank > 1, norm_original, NULL))",
        totaltax="IF(norm_rank > 1, 0, first_tax)",
    )


@cache
def _build_cleaning_expressions(rules: Rules) -> dict[str, Column]:
    """Build the cleaning expressions. Cached because this takes thousands of JVM calls."""
    filled_cols = {
        name: coalesce(name, lit(0)) for name in (*TAX_HEADS, "rate", "taxablevalue")
    }
    return filled_cols | {
        "taxablevalue": round_to_unit(filled_cols["taxablevalue"]),
        "raw_tax": total_tax(),
        "invoice_date": parse_invoice_date(col("invoice_date"), rules),
        "invoiceno_New1": normalize_invoice_number(col("invoiceno"), rules),
        "valid_id": is_valid_tax_id(col("ctinno"), rules),
        "is_portal": is_portal_line(),
    }


def _rank_duplicates(
    lines_df: DataFrame, groups: Groups, key: Key, rank_col: str, original_id_col: str
) -> DataFrame:
    def add_rank(df: DataFrame, duplicate_groups: Groups) -> DataFrame:
        return duplicate_groups.annotate(
            df, RowNumberSpec(rank_col), **{original_id_col: "min(row_id)"}
        )

    return groups.subdivide(lines_df, key, add_rank)


def _standardize_ledger(
    ledger_df: DataFrame, source: str, rate_sql: str, keep: Sequence[str]
) -> DataFrame:
    return ledger_df.selectExpr(
        f"'{source}' AS Datasource",
        "row_id",
        *(
            f"coalesce({name}, '{MISSING_PLACEHOLDER}') AS {name}"
            for name in ("gstin", "ctinno", "invoiceno")
        ),
        "invoice_date",
        "taxablevalue",
        *TAX_HEADS,
        f"{rate_sql} AS rate",
        *keep,
    )
