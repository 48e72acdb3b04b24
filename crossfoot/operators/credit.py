"""Claimable tax credit: tax that a company has booked and matched and its suppliers have filed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    regexp_replace,
    when,
)

from crossfoot.functions.amounts import round_to_unit, sum_where
from crossfoot.functions.sides import (
    has_verdict,
    is_matched,
    is_portal_line,
    is_register_line,
)
from crossfoot.operators.diagnostics import explain_matches
from crossfoot.operators.matching import STAGES, Stage
from crossfoot.rules import MISSING_PLACEHOLDER
from crossfoot.sources.scratch import materialize

# Portal columns that describe the return a line was filed in.
FILING_COLUMNS = ("period", "counter_filing_status", "reversecharge")

_STAGE_GROUP_KEY = ["gstin", "ctinno", "stage_key"]


def compute_claimable_by_period(lines: DataFrame) -> DataFrame:
    """Compute matched and claimable tax per company and return period.

    A matched register line is assigned to its partner's return, falling back to the return of the
    last portal line in its match group. ``lines`` is the union of both sides and must include the
    ``FILING_COLUMNS``.
    """
    is_credit_note = col("valid_id") & ~col("is_duplicate") & (col("raw_tax") < 0)
    match_key = coalesce(
        *(when(has_verdict(stage.verdict), _key(stage)) for stage in STAGES)
    )
    explained_df = materialize(
        explain_matches(lines, scope=["gstin"])
        .filter(is_portal_line() | is_matched())
        .select(
            *("Datasource", "row_id", "gstin", "ctinno", "totaltax", *FILING_COLUMNS),
            col("partner_row_id").alias("filing_id"),
            when(is_credit_note, round_to_unit(-col("raw_tax"))).alias("credited"),
            match_key.alias("stage_key"),
            when(is_portal_line(), array(*map(_key, STAGES))).alias("stage_keys"),
        )
    )
    portal_df = explained_df.filter(is_portal_line())
    filings_df = portal_df.select(col("row_id").alias("filing_id"), *FILING_COLUMNS)
    claims_df = _with_filing_ids(explained_df.filter(is_register_line()), portal_df)
    credit_notes_df = portal_df.select("gstin", "credited", *FILING_COLUMNS).dropna(
        subset="credited"
    )
    return _aggregate_claimable_tax(
        claims_df.join(filings_df, "filing_id", "left").unionByName(
            credit_notes_df, True
        )
    )


def _key(stage: Stage) -> Column:
    return array(lit(stage.name), *(col(name).cast("string") for name in stage.key))


def _with_filing_ids(matched_df: DataFrame, portal_df: DataFrame) -> DataFrame:
    """Return ``gstin``, ``totaltax`` and ``filing_id``, summing unpaired lines per match group."""
    total_tax = F.sum("totaltax").alias("totaltax")
    unpaired_df = materialize(
        matched_df.filter(isnull("filing_id")).groupBy(*_STAGE_GROUP_KEY).agg(total_tax)
    )
    exploded_df = portal_df.withColumn("stage_key", explode("stage_keys"))
    candidates_df = exploded_df.join(unpaired_df, _STAGE_GROUP_KEY, "left_semi")
    last_lines_df = candidates_df.groupBy(*_STAGE_GROUP_KEY).agg(
        F.max("row_id").alias("filing_id")
    )
    output_columns = ["gstin", "totaltax", "filing_id"]
    paired_df = matched_df.dropna(subset="filing_id").select(*output_columns)
    return paired_df.union(
        unpaired_df.join(last_lines_df, _STAGE_GROUP_KEY, "left").select(
            *output_columns
        )
    )


def _aggregate_claimable_tax(entries_df: DataFrame) -> DataFrame:
    is_filed, is_reverse_charge = (
        coalesce(col(flag).isin("Y", "y"), lit(False)) for flag in FILING_COLUMNS[1:]
    )
    period = coalesce(
        regexp_replace("period", r"^(\d{5})\z", "0$1"), lit(MISSING_PLACEHOLDER)
    )
    totals_df = entries_df.groupBy("gstin", period.alias("period")).agg(
        sum_where(lit(True), "totaltax").alias("matched_tax"),
        sum_where(is_reverse_charge, "totaltax").alias("reverse_charge_tax"),
        sum_where(~is_reverse_charge & ~is_filed, "totaltax").alias("pending_tax"),
        sum_where(~is_reverse_charge & is_filed, "credited").alias("credit_note_tax"),
    )
    claimable_tax = expr(
        "matched_tax - reverse_charge_tax - pending_tax - credit_note_tax"
    )
    return totals_df.withColumn("claimable_tax", claimable_tax)
