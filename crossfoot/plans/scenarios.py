"""What-if jobs that run the reconciliation with alternative rules, scopes and dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators import scenarios
from crossfoot.operators.reconcile import reconcile
from crossfoot.operators.reports import detail_report
from crossfoot.plans.inputs import compute_company_verdicts, read_lines
from crossfoot.rules import CORRECTED, STANDARD

FISCAL_YEAR_CUTOFFS = tuple(date(year, 4, 1) for year in range(2018, 2023))


def reconcile_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ``gstin`` independently, in a single pass.

    Use this when the ledgers contain multiple companies. The output schema matches
    ``reconcile_detail``.
    """
    return detail_report(compute_company_verdicts(spark, data_dir))


def reconcile_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with the ``CORRECTED`` rules. The output schema matches ``reconcile_detail``."""
    return detail_report(reconcile(read_lines(spark, data_dir), CORRECTED))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the verdicts under the standard and the corrected rules.

    Returns the line count and tax per side and verdict pair, showing the impact of switching rules.
    """
    return scenarios.compare_rule_sets(read_lines(spark, data_dir), STANDARD, CORRECTED)


def tolerance_sweep(
    spark: SparkSession, data_dir: str, tolerances: Sequence[int] = (0, 1, 10, 100)
) -> DataFrame:
    """Aggregate line counts and tax by side and verdict for each of the given tolerances.

    Shows how a stricter or looser tolerance would change the results.
    """
    return scenarios.sweep_tolerances(read_lines(spark, data_dir), tolerances)


def verdict_history(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = FISCAL_YEAR_CUTOFFS
) -> DataFrame:
    """Replay the reconciliation on the data loaded as of each cutoff.

    Returns one row per line and verdict validity period, showing when a discrepancy appeared or was
    resolved.
    """
    return scenarios.build_verdict_history(
        read_lines(spark, data_dir, keep=["loaded_at"]), cutoffs
    )


def reconcile_residual_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the reconciliation on the unmatched lines until no new matches are found.

    Matched lines remain in the group totals of later stages and can mask further matches. Returns
    one row per line with its initial and final verdicts.
    """
    return scenarios.reconcile_until_stable(read_lines(spark, data_dir))


def repair_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate repairing dates that use other formats or have the day and month swapped.

    Returns one row per line whose date or verdict changes, including verdict changes caused by
    repairs to other lines.
    """
    return scenarios.simulate_date_repairs(read_lines(spark, data_dir))
