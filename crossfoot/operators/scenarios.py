"""Rerun reconciliation with different rules, at different cutoff dates, or on unreconciled lines.

Variants of a line with the same counterparty are generated after the shuffle, so they share it.
"""

import itertools
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    replace,
    struct,
    when,
)

from crossfoot import labels
from crossfoot.functions.dates import parse_ambiguous_date, parse_invoice_date
from crossfoot.functions.identifiers import is_valid_tax_id, normalize_invoice_number
from crossfoot.functions.sides import has_verdict, is_matched, is_register_line
from crossfoot.operators.cleaning import MATCHING_COLUMNS, clean_lines
from crossfoot.operators.groups import Groups, apply_within_groups
from crossfoot.operators.incremental import verdict_changes
from crossfoot.operators.matching import INVOICE_STAGES, STAGES, run_stages
from crossfoot.operators.reconcile import classify, give_verdicts, reconcile
from crossfoot.rules import STANDARD, Rules
from crossfoot.sources.scratch import checkpoint, materialize

_LINE_KEY = ("Datasource", "row_id")
# Columns required by stages 3 to 5 and the final classification.
_POST_INVOICE_STAGE_COLUMNS = (
    *(
        "is_portal",
        "is_duplicate",
        "FY",
        "ctinno",
        "row_id",
        "taxablevalue",
        "totaltax",
    ),
    *(
        stage[metric]
        for stage in INVOICE_STAGES
        for metric in ("own_tax", "other_tax", "gap")
    ),
)


def sweep_tolerances(
    lines: DataFrame, tolerances: Sequence[int], rules: Rules = STANDARD
) -> DataFrame:
    """Aggregate line counts and tax by tolerance (``allowed_difference``), side and verdict.

    Only the stages that depend on earlier matches are rerun for each tolerance.
    """
    tolerance_col = "allowed_difference"
    shared_stages = [stage for stage in STAGES if not stage.after]
    dependent_stages = [stage for stage in STAGES if stage.after]
    run_dependent = partial(
        run_stages, rules=rules, stages=dependent_stages, tolerance_column=tolerance_col
    )

    def match_per_tolerance(df: DataFrame, counterparty_groups: Groups) -> DataFrame:
        compared = run_stages(
            clean_lines(df, rules), counterparty_groups, rules, shared_stages
        )
        variants = compared.withColumn(
            tolerance_col, explode(lit(sorted(set(tolerances))))
        )
        return counterparty_groups.subdivide(variants, [tolerance_col], run_dependent)

    return (
        classify(
            apply_within_groups(lines, ["ctinno"], match_per_tolerance),
            rules,
            tolerance_col,
        )
        .groupBy(tolerance_col, "Datasource", "Final_Remarks")
        .agg(count("*").alias("lines"), F.sum("totaltax").alias("tax"))
    )


def compare_rule_sets(
    lines: DataFrame, old_rules: Rules, new_rules: Rules
) -> DataFrame:
    """Aggregate line counts and tax by side and by the verdict under each of two rule sets."""

    def apply_rule_sets(df: DataFrame, counterparty_groups: Groups) -> DataFrame:
        with_original = df.withColumn("original", struct(*df.columns))
        old_verdicts = give_verdicts(
            clean_lines(with_original, old_rules), counterparty_groups, old_rules
        ).selectExpr(
            # Reuse the counterparty column so Spark keeps the partitioning and avoids a shuffle.
            *(name if name == "ctinno" else f"original.{name}" for name in df.columns),
            "Final_Remarks AS old_remarks",
            "totaltax AS old_tax",
        )
        return give_verdicts(
            clean_lines(old_verdicts, new_rules), counterparty_groups, new_rules
        )

    return (
        apply_within_groups(lines, ["ctinno"], apply_rule_sets)
        .groupBy("Datasource", "old_remarks", col("Final_Remarks").alias("new_remarks"))
        .agg(
            count("*").alias("lines"),
            F.sum("old_tax").alias("old_tax"),
            F.sum("totaltax").alias("new_tax"),
        )
    )


def simulate_id_repairs(
    lines: DataFrame, repairs: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return lines on either side whose verdict or tax would change if register IDs were replaced.

    ``repairs`` maps a ``ctinno`` to its ``suggested_ctinno``. Only the counterparties that lose or
    gain lines are reconciled.
    """
    repairs = materialize(repairs.select("ctinno", "suggested_ctinno"))
    affected_ids = repairs.select(
        explode(array("ctinno", "suggested_ctinno")).alias("ctinno")
    )
    affected = checkpoint(lines.join(affected_ids, "ctinno", "left_semi"))
    new_id = coalesce(when(is_register_line(), col("suggested_ctinno")), "ctinno")
    repaired = affected.join(repairs, "ctinno", "left").withColumn("ctinno", new_id)
    changes = verdict_changes(
        reconcile(affected, rules), reconcile(checkpoint(repaired), rules)
    )
    return changes.drop("change_kind")


def build_verdict_history(
    lines: DataFrame, cutoffs: Sequence[date], rules: Rules = STANDARD
) -> DataFrame:
    """Reconcile the lines loaded before each cutoff and return each verdict's validity interval.

    ``lines`` must include ``loaded_at``. A line's current verdict has a null ``valid_to``.

    Only lines with hot counterparty keys are reshuffled. Stages 1 and 2 only compare lines with
    the same normalised invoice number, so they share one such shuffle, which runs before the
    lines are exploded by cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    side = when(col("is_portal"), labels.PORTAL).otherwise(labels.REGISTER)
    normalized_number = normalize_invoice_number(col("invoiceno"), rules)
    remaining_stages = [stage for stage in STAGES if stage not in INVOICE_STAGES]
    run_invoice_stages = partial(run_stages, rules=rules, stages=INVOICE_STAGES)
    assign_verdicts = partial(give_verdicts, rules=rules, stages=remaining_stages)
    zeroed_tax_columns = ["invoiceno", "raw_tax"] if rules.explain_zeroed_tax else []

    def match_by_number(df: DataFrame, number_groups: Groups) -> DataFrame:
        intervals = _explode_cutoff_intervals(df, number_groups).withColumn(
            "Datasource", side
        )
        return (
            number_groups.subdivide(intervals, ["since"], run_invoice_stages)
            .withColumn("valid_from", explode(lit(cutoffs)))
            .filter("valid_from >= since AND (valid_from < until OR until IS NULL)")
            .select("valid_from", *_POST_INVOICE_STAGE_COLUMNS, *zeroed_tax_columns)
        )

    def build_history(df: DataFrame, counterparty_groups: Groups) -> DataFrame:
        normalized = df.withColumn("invoiceno_New1", normalized_number)
        compared = counterparty_groups.subdivide(
            normalized, ["invoiceno_New1"], match_by_number
        )
        compared = compared.withColumn(
            "valid_id", is_valid_tax_id(col("ctinno"), rules)
        )
        verdicts = counterparty_groups.subdivide(
            compared, ["valid_from"], assign_verdicts
        )
        verdicts, line_groups = counterparty_groups.gather(
            verdicts, ["is_portal", "row_id"]
        )
        history_window = Window.partitionBy(*line_groups.key).orderBy("valid_from")
        return (
            verdicts.withColumn("previous", lag("Final_Remarks").over(history_window))
            .filter(~col("Final_Remarks").eqNullSafe(col("previous")))
            .withColumn("valid_to", lead("valid_from").over(history_window))
            .select(
                side.alias("Datasource"),
                "row_id",
                "valid_from",
                "valid_to",
                "Final_Remarks",
            )
        )

    return apply_within_groups(
        _select_history_lines(lines, cutoffs, rules), ["ctinno"], build_history
    )


def reconcile_until_stable(lines: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Repeatedly reconcile the remaining unreconciled lines until no new matches are found.

    Returns each line's ``first_remarks``, its final verdict and the ``match_round`` it matched in.
    Counterparties with no new match have converged and are excluded from later rounds.
    """
    is_unreconciled = has_verdict(*labels.UNRECONCILED)
    retained_columns = [*MATCHING_COLUMNS, "first_remarks"]

    def run_round(df: DataFrame, counterparty_groups: Groups) -> DataFrame:
        verdicts = give_verdicts(df, counterparty_groups, rules).withColumn(
            "matched", is_matched()
        )
        return counterparty_groups.annotate(verdicts, goes_on="bool_or(matched)")

    verdicts = reconcile(lines, rules).withColumns(
        {"first_remarks": col("Final_Remarks"), "goes_on": lit(True)}
    )
    round_results = []
    for round_number in itertools.count(1):
        should_retry = (is_unreconciled & col("goes_on")).alias("retry")
        verdicts = checkpoint(
            verdicts.select(
                *retained_columns, "totaltax", "Final_Remarks", should_retry
            )
        )
        match_round = when(is_matched(), round_number).alias("match_round")
        round_results.append(
            verdicts.filter("NOT retry").select(
                *_LINE_KEY, "totaltax", "first_remarks", "Final_Remarks", match_round
            )
        )
        remaining = verdicts.filter("retry").select(*retained_columns)
        if remaining.isEmpty():
            break
        verdicts = apply_within_groups(remaining, ["ctinno"], run_round)
    return reduce(DataFrame.union, round_results)


def simulate_date_repairs(lines: DataFrame) -> DataFrame:
    """Return the lines on either side whose date or verdict changes under lenient date parsing.

    ``read_date`` accepts the additional date formats. ``repaired_date`` also applies the date order
    inferred for each ledger (one side of one company): if more of its dates are valid only as
    day-first than only as month-first, its ambiguous dates are parsed as day-first.
    """
    raw_date = col("invoice_date")
    ledger_key = ["Datasource", "gstin"]
    month_first, day_first = parse_ambiguous_date(raw_date)
    prefers_day_first = (count(day_first) > count(month_first)).alias("day_first")
    date_orders = materialize(lines.groupBy(*ledger_key).agg(prefers_day_first))
    parsed_date = parse_invoice_date(raw_date, Rules(further_date_forms=True))
    parsed = lines.join(date_orders, ledger_key).withColumn("read_date", parsed_date)
    repaired_date = coalesce(when(col("day_first"), day_first), "read_date").cast(
        "string"
    )
    old_verdicts = reconcile(lines).selectExpr(
        *_LINE_KEY, "invoice_date AS old_date", "Final_Remarks AS old_remarks"
    )
    new_verdicts = reconcile(
        materialize(parsed.withColumn("invoice_date", repaired_date))
    ).selectExpr(
        *_LINE_KEY,
        "read_date",
        "invoice_date AS repaired_date",
        "FY",
        "Final_Remarks AS new_remarks",
    )
    changed = old_verdicts.join(new_verdicts, list(_LINE_KEY)).filter(
        "old_date IS DISTINCT FROM repaired_date OR old_remarks != new_remarks"
    )
    date_columns = ["old_date", "read_date", "repaired_date"]
    return changed.select(*_LINE_KEY, *date_columns, "FY", "old_remarks", "new_remarks")


def _select_history_lines(
    lines: DataFrame, cutoffs: Sequence[date], rules: Rules
) -> DataFrame:
    """Return cleaned lines loaded before any cutoff, with the earliest such as ``first_cutoff``.

    ``cutoffs`` must be sorted. Derivable columns are dropped to reduce shuffle size. Financial
    years are only compared with each other, so they are encoded as integers.
    """
    load_date = col("loaded_at").cast("date")
    first_cutoff = coalesce(
        *(when(load_date < cutoff, cutoff) for cutoff in cutoffs), lit(None)
    )
    # Keep low-cardinality columns adjacent so the rows compress better.
    projected = clean_lines(lines, rules).select(
        "is_portal",
        first_cutoff.alias("first_cutoff"),
        replace(col("FY"), lit("-")).cast("int").alias("FY"),
        *("rate", "ctinno", "invoiceno", "raw_tax", "taxablevalue", "row_id"),
    )
    return projected.filter("first_cutoff IS NOT NULL")


def _explode_cutoff_intervals(lines: DataFrame, groups: Groups) -> DataFrame:
    """Emit one row per line and cutoff interval in which it is loaded and its group is unchanged.

    Intervals run from ``since`` (inclusive) to ``until`` (exclusive, null for the last interval).
    """
    return (
        groups.annotate(lines, arrivals="collect_set(first_cutoff)")
        .withColumn("since", explode("arrivals"))
        .filter("since >= first_cutoff")
        .withColumn("until", expr("array_min(filter(arrivals, day -> day > since))"))
        .drop("arrivals", "first_cutoff")
    )
