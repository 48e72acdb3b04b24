"""Predicates on a line's side (register or portal) and match status, and per-side aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from crossfoot import labels
from crossfoot.functions.amounts import sum_where


def is_register_line() -> Column:
    """Check whether the line comes from the purchase register."""
    return expr(f"Datasource = '{labels.REGISTER}'")


def is_portal_line() -> Column:
    """Check whether the line comes from the portal statement."""
    return expr(f"Datasource = '{labels.PORTAL}'")


def has_verdict(*statuses: str) -> Column:
    """Check whether the line has one of the given match statuses."""
    return col("Final_Remarks").isin(*statuses)


def is_matched() -> Column:
    """Check whether the line has one of the five statuses in ``labels.MATCHED``."""
    return has_verdict(*labels.MATCHED)


def signed_by_side(amount_col: str) -> Column:
    """Negate portal amounts so that summing the result gives register minus portal."""
    return when(is_register_line(), col(amount_col)).otherwise(-col(amount_col))


def tax_by_side(amount_col: str) -> list[Column]:
    """Return the ``register_tax`` and ``portal_tax`` aggregates, each 0 if its side has no rows."""
    return [
        sum_where(is_register_line(), amount_col).alias("register_tax"),
        sum_where(is_portal_line(), amount_col).alias("portal_tax"),
    ]
