"""The five matching stages that compare tax totals across the ledgers.

Every stage groups the lines of both sides by a key and adds these metrics to each line:

- ``ordinal``: its row number within its side of the group, in file order;
- ``paired``: whether the other side has a line with the same ordinal;
- ``eligible``: whether the stage considers the line at all;
- ``own_tax`` and ``other_tax``: its side's total, and the total it is compared with;
- ``gap``: the minimum tolerance at which the totals match, or null if they can never match.

Pairing needs no join: a line is paired if and only if its ordinal is at most the other side's
line count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from crossfoot import labels
from crossfoot.operators.cleaning import rank_exact_copies, rank_normalized_duplicates
from crossfoot.operators.groups import Groups, RowNumberSpec
from crossfoot.rules import Rules

_MAX_TAX = 2**63 - 1

# Two metrics derived from the temporary columns added by ``_add_group_stats``.
_ORDINAL_SQL = "(_position - IF(is_portal, _register_lines, 0))"
_IS_PAIRED_SQL = f"({_ORDINAL_SQL} <= least(_register_lines, _portal_lines))"


@dataclass(frozen=True)
class Stage:
    """A matching stage.

    Attributes:
        number: The stage number, from 1 to 5.
        name: The stage name used in reports.
        key: The grouping columns, in addition to the counterparty.
        verdict: The verdict assigned to matched lines.
        after: Earlier stages whose matched lines are ineligible for this one.
    """

    number: int
    name: str
    key: tuple[str, ...]
    verdict: str
    after: tuple["Stage", ...] = ()

    def __getitem__(self, metric: str) -> str:
        """Return the column name for one of this stage's metrics."""
        return f"stage{self.number}_{metric}"

    def hit(self, tolerance: int | str) -> str:
        """Return a SQL predicate for a match in this stage. ``tolerance`` may be a column name."""
        return f"(({self['gap']} <= {tolerance}) IS TRUE)"


EXACT = Stage(1, "match_exact", ("invoiceno",), labels.MATCHED_EXACT)
NORMALIZED = Stage(
    2, "match_normalized", ("invoiceno_New1", "FY"), labels.MATCHED_NORMALIZED
)
TAXABLE_VALUE = Stage(
    3,
    "match_taxable_value",
    ("taxablevalue", "FY"),
    labels.MATCHED_TAXABLE_VALUE,
    after=(EXACT, NORMALIZED),
)
COUNTERPARTY_YEAR = Stage(
    4, "match_counterparty_year", ("FY",), labels.MATCHED_COUNTERPARTY_YEAR
)
INVOICE_TOTAL = Stage(
    5,
    "match_invoice_total",
    (EXACT["own_tax"], "FY"),
    labels.MATCHED_INVOICE_TOTAL,
    after=(EXACT, NORMALIZED, TAXABLE_VALUE),
)

STAGES = (EXACT, NORMALIZED, TAXABLE_VALUE, COUNTERPARTY_YEAR, INVOICE_TOTAL)
# Matching yearly totals are the weakest evidence, so stage 5 takes precedence over stage 4.
STAGES_BY_PRECEDENCE = (
    EXACT,
    NORMALIZED,
    TAXABLE_VALUE,
    INVOICE_TOTAL,
    COUNTERPARTY_YEAR,
)
# These stages compare the same invoice across ledgers, so their totals can also show an excess.
INVOICE_STAGES = (EXACT, NORMALIZED)

_EVIDENCE_ONLY_COLUMNS = [
    stage[metric]
    for stage in STAGES
    for metric in ("ordinal", "paired", "eligible", "own_tax", "other_tax")
    if not (stage in INVOICE_STAGES and metric.endswith("_tax"))
]


def run_stages(
    lines: DataFrame,
    counterparty: Groups,
    rules: Rules,
    stages: Sequence[Stage] = STAGES,
    tolerance_column: str | None = None,
    evidence: bool = False,
) -> DataFrame:
    """Add the metrics of the given stages to cleaned lines. Stages 1 and 2 also rank duplicates.

    Args:
        lines: Cleaned lines, including the metrics of any prerequisite stages.
        counterparty: The counterparty groups, from ``apply_within_groups``.
        rules: The rule set to apply.
        stages: The stages to run, in order.
        tolerance_column: A grouping key column that overrides ``rules.tolerance``.
        evidence: Whether to keep all metrics, not only those needed for the verdict.
    """
    tolerance = tolerance_column or rules.tolerance
    for stage in stages:
        # Stage 4 reads its input twice, and by then the lines also include the stage 5 key.
        if stage in (stages[0], COUNTERPARTY_YEAR):
            lines, counterparty = counterparty.pin(lines)
        if stage is COUNTERPARTY_YEAR:
            lines = _compare_years(lines, counterparty, rules)
        elif stage.after:
            eligible = f"(NOT ({' OR '.join(prior_stage.hit(tolerance) for prior_stage in stage.after)}))"
            compare = partial(
                _compare_eligible, rules=rules, stage=stage, eligible=eligible
            )
            lines = counterparty.subdivide(lines, stage.key, compare)
        else:
            compare = partial(_compare_invoices, rules=rules, stage=stage)
            lines = counterparty.subdivide(lines, stage.key, compare)
        if not evidence:
            lines = lines.drop(*_EVIDENCE_ONLY_COLUMNS)
    return lines


def _compare_invoices(
    lines: DataFrame, invoice: Groups, rules: Rules, stage: Stage
) -> DataFrame:
    """Run stage 1 or 2, first ranking duplicates by the stage key to exclude them from matching.

    When pairing by position, an unpaired line is compared with the other side's total multiplied
    by that side's line count.
    """
    if stage is EXACT:
        lines = rank_exact_copies(lines, invoice)
        tax = "first_tax"
        rank_column = "dup_rank"
    else:
        lines = rank_normalized_duplicates(lines, invoice)
        tax = "totaltax"
        rank_column = "norm_rank"
    own_tax = _own_side_sql("sum")
    other_tax = _other_side_sql("sum")
    if rules.pair_by_position:
        scaled_other_tax = (
            f"try_multiply({_other_side_sql('lines')}, coalesce({other_tax}, 0))"
        )
        other_tax = f"IF({_IS_PAIRED_SQL}, {other_tax}, coalesce({scaled_other_tax}, {_MAX_TAX}))"
    gap = f"IF({rank_column} = 1, {_tax_gap_sql(own_tax, other_tax)}, NULL)"
    with_stats = _add_group_stats(lines, invoice, tax)
    return _select_stage_metrics(
        lines, with_stats, stage, own_tax=own_tax, other_tax=other_tax, gap=gap
    )


def _compare_eligible(
    lines: DataFrame, group: Groups, rules: Rules, stage: Stage, eligible: str
) -> DataFrame:
    """Run stage 3 or 5, which only match lines that their prerequisite stages left unmatched.

    When pairing by position, totals cover the whole group, including already matched lines, and
    the other side's total is null unless one of its eligible lines is paired.
    """
    own_tax = f"IF({eligible}, {_own_side_sql('sum')}, NULL)"
    other_tax = _other_side_sql("sum")
    if rules.pair_by_position:
        eligible_pair_flags = _aggregate_per_side(
            "offers", "max", f"{eligible} AND {_IS_PAIRED_SQL}"
        )
        with_stats = group.annotate(
            _add_group_stats(lines, group, "totaltax"), **eligible_pair_flags
        )
        other_tax = f"IF({_other_side_sql('offers')}, {other_tax}, NULL)"
    else:
        with_stats = _add_group_stats(lines, group, f"IF({eligible}, totaltax, NULL)")
    gap = _tax_gap_sql(own_tax, other_tax)
    return _select_stage_metrics(
        lines,
        with_stats,
        stage,
        eligible,
        own_tax=own_tax,
        other_tax=other_tax,
        gap=gap,
    )


def _compare_years(lines: DataFrame, counterparty: Groups, rules: Rules) -> DataFrame:
    """Run stage 4, which compares tax totals per counterparty and fiscal year.

    When pairing by position, an unpaired line is compared with the mean ``other_tax`` of its
    side's paired lines across all years. Its gap uses integer arithmetic, because rounding the
    mean could change a verdict.
    """
    stage = COUNTERPARTY_YEAR
    with_stats = counterparty.subdivide(
        lines, stage.key, partial(_add_group_stats, tax="totaltax")
    )
    own_tax = _own_side_sql("sum")
    other_tax = _other_side_sql("sum")
    gap = _tax_gap_sql(own_tax, other_tax)
    if rules.pair_by_position:
        # Emit the pair count only on the first line of each year so that it is summed once.
        year_pair_count = (
            "IF(_position = 1, least(_register_lines, _portal_lines), NULL)"
        )
        with_stats = counterparty.annotate(
            with_stats,
            _pairs=f"sum({year_pair_count})",
            _register_faced=f"sum({year_pair_count} * {_cast_to_decimal('_portal_sum')})",
            _portal_faced=f"sum({year_pair_count} * {_cast_to_decimal('_register_sum')})",
        )
        weighted_other_tax = _own_side_sql("faced")
        scaled_gap = _tax_gap_sql(
            f"{_cast_to_decimal(own_tax)} * _pairs", weighted_other_tax
        )
        gap = f"IF({_IS_PAIRED_SQL}, {gap}, ({scaled_gap} + _pairs - 1) div nullif(_pairs, 0))"
        other_tax = f"IF({_IS_PAIRED_SQL}, double({other_tax}), try_divide(double({weighted_other_tax}), _pairs))"
    return _select_stage_metrics(
        lines, with_stats, stage, own_tax=own_tax, other_tax=other_tax, gap=gap
    )


def _add_group_stats(lines: DataFrame, group: Groups, tax: str) -> DataFrame:
    """Add per-group row numbers (register lines first) and each side's line count and tax sum."""
    aggregates = _aggregate_per_side("lines", "count", "1") | _aggregate_per_side(
        "sum", "sum", tax
    )
    return group.annotate(
        lines, RowNumberSpec("_position", ["is_portal", "row_id"]), **aggregates
    )


def _select_stage_metrics(
    lines: DataFrame,
    with_stats: DataFrame,
    stage: Stage,
    eligible: str = "true",
    **comparison_exprs: str,
) -> DataFrame:
    """Select the columns of ``lines`` plus the stage's metrics, dropping temporary columns."""
    metrics = {
        "ordinal": _ORDINAL_SQL,
        "paired": _IS_PAIRED_SQL,
        "eligible": eligible,
        **comparison_exprs,
    }
    aliased_exprs = (f"{sql} AS {stage[name]}" for name, sql in metrics.items())
    return with_stats.selectExpr(*lines.columns, *aliased_exprs)


def _aggregate_per_side(
    name: str, agg_function: str, value_expr: str
) -> dict[str, str]:
    """Build one SQL aggregate per side, referenced by ``_own_side_sql`` and ``_other_side_sql``."""
    return {
        f"_register_{name}": f"{agg_function}(IF(is_portal, NULL, {value_expr}))",
        f"_portal_{name}": f"{agg_function}(IF(is_portal, {value_expr}, NULL))",
    }


def _own_side_sql(name: str) -> str:
    return f"IF(is_portal, _portal_{name}, _register_{name})"


def _other_side_sql(name: str) -> str:
    return f"IF(is_portal, _register_{name}, _portal_{name})"


def _tax_gap_sql(own_tax: str, other_tax: str) -> str:
    """Return SQL for the absolute tax difference, or null if ``other_tax`` is 0 (no counterpart)."""
    return f"IF({other_tax} != 0, abs({own_tax} - {other_tax}), NULL)"


def _cast_to_decimal(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38, 0))"
