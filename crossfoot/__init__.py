"""Crossfoot reconciles purchase registers with the tax portal's statement on Apache Spark."""

from crossfoot.operators.cleaning import stack_ledgers
from crossfoot.operators.reconcile import reconcile
from crossfoot.operators.reports import detail_report, tax_by_invoice, tax_by_year
from crossfoot.rules import CORRECTED, STANDARD, Rules

__all__ = [
    "CORRECTED",
    "STANDARD",
    "Rules",
    "detail_report",
    "reconcile",
    "stack_ledgers",
    "tax_by_invoice",
    "tax_by_year",
]
