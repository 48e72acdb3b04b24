"""The reconciliation pipeline, which assigns exactly one verdict to each stacked ledger line."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from crossfoot import labels
from crossfoot.operators.cleaning import clean_lines
from crossfoot.operators.groups import Groups, with_sql_columns, apply_within_groups
from crossfoot.operators.matching import (
    INVOICE_STAGES,
    STAGES,
    STAGES_BY_PRECEDENCE,
    Stage,
    run_stages,
)
from crossfoot.rules import MISSING_PLACEHOLDER, STANDARD, Rules


def reconcile(
    lines: DataFrame, rules: Rules = STANDARD, scope: Sequence[str] = ()
) -> DataFrame:
    """Clean the lines, flag duplicates, run the five matching stages and assign verdicts.

    Every grouping key includes the counterparty, so all steps share a single shuffle.

    Args:
        lines: Both ledgers, from ``stack_ledgers``.
        rules: The rule set to apply.
        scope: Columns that partition the lines into separate reconciliations, such as ``gstin``.

    Returns:
        One row per line with the cleaned columns, the final tax ``totaltax``, the verdict
        ``Final_Remarks``, and the ranks and stage metrics used to derive the verdict.
    """

    def clean_and_classify(df: DataFrame, counterparty: Groups) -> DataFrame:
        return give_verdicts(clean_lines(df, rules), counterparty, rules)

    return apply_within_groups(lines, ["ctinno", *scope], clean_and_classify)


def reconcile_cleaned(
    cleaned: DataFrame, rules: Rules = STANDARD, scope: Sequence[str] = ()
) -> DataFrame:
    """Reconcile lines that are already cleaned; see ``reconcile``."""
    return apply_within_groups(
        cleaned, ["ctinno", *scope], partial(give_verdicts, rules=rules)
    )


def give_verdicts(
    cleaned: DataFrame,
    counterparty: Groups,
    rules: Rules = STANDARD,
    stages: Sequence[Stage] = STAGES,
) -> DataFrame:
    """Flag duplicates, run the stages and assign verdicts, as an ``apply_within_groups`` step.

    ``stages`` may omit any stage whose metrics are already present on the lines.
    """
    return classify(run_stages(cleaned, counterparty, rules, stages), rules)


def classify(
    lines: DataFrame, rules: Rules, tolerance_column: str | None = None
) -> DataFrame:
    """Add ``Final_Remarks``, in order of precedence: quality issue, best match, excess, one-sided."""
    tolerance = tolerance_column or rules.tolerance
    conditions = [
        *_quality_issue_conditions(rules),
        *((stage.hit(tolerance), stage.verdict) for stage in STAGES_BY_PRECEDENCE),
        *_excess_conditions(),
        ("is_portal", labels.PORTAL_ONLY),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{verdict}'" for condition, verdict in conditions
    )
    return with_sql_columns(
        lines, Final_Remarks=f"CASE {when_clauses} ELSE '{labels.REGISTER_ONLY}' END"
    )


def _quality_issue_conditions(rules: Rules) -> list[tuple[str, str]]:
    conditions = [
        ("NOT valid_id", labels.INVALID_TAX_ID),
        ("is_duplicate", labels.DUPLICATE),
    ]
    if rules.explain_zeroed_tax:
        conditions.append(
            (f"invoiceno = '{MISSING_PLACEHOLDER}'", labels.MISSING_NUMBER)
        )
        conditions.append(("raw_tax < 0", labels.NEGATIVE_TAX))
    return [*conditions, ("totaltax = 0", labels.ZERO_TAX)]


def _excess_conditions() -> list[tuple[str, str]]:
    """Return conditions labeling the side with more tax when the other side also has invoice tax."""
    conditions = []
    for stage in INVOICE_STAGES:
        own_tax = stage["own_tax"]
        other_tax = stage["other_tax"]
        tax_differs = f"{other_tax} != 0 AND {other_tax} != {own_tax}"
        conditions.append(
            (
                f"{tax_differs} AND ({own_tax} > {other_tax}) = is_portal",
                labels.EXCESS_IN_PORTAL,
            )
        )
        conditions.append((tax_differs, labels.EXCESS_IN_REGISTER))
    return conditions
