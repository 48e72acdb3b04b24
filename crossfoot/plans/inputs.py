"""Shared helpers for loading and reconciling job inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators.cleaning import stack_ledgers
from crossfoot.operators.reconcile import reconcile
from crossfoot.rules import STANDARD, Rules
from crossfoot.sources.tables import read_table


def read_ledgers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the purchase register and the portal statement."""
    register = read_table(spark, data_dir, "purchase_register")
    return register, read_table(spark, data_dir, "portal_statement")


def read_lines(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read both ledgers and union them into one DataFrame."""
    return stack_ledgers(*read_ledgers(spark, data_dir), keep)


def compute_pooled_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = STANDARD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Reconcile the two ledgers with all companies pooled together."""
    return reconcile(read_lines(spark, data_dir, keep), rules)


def compute_company_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = STANDARD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Reconcile the two ledgers independently for each company."""
    return reconcile(read_lines(spark, data_dir, keep), rules, scope=["gstin"])
