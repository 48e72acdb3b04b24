"""Reconciliation reports (line detail, tax by invoice, tax by year) and their mailing list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    expr,
    inline,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from crossfoot import labels
from crossfoot.functions.amounts import MONEY_TOTAL_TYPE, sum_where, total_tax
from crossfoot.functions.sides import (
    has_verdict,
    is_portal_line,
    is_register_line,
    tax_by_side,
)
from crossfoot.operators.groups import RowNumberSpec, number_by_row_id, number_rows
from crossfoot.rules import MISSING_PLACEHOLDER

# The columns of the detail report, in output order.
DETAIL_COLUMNS = (
    "ctinno",
    "FY",
    "gstin",
    "invoice_date",
    "invoiceno",
    "invoiceno_New1",
    "taxablevalue",
    "totaltax",
    "Datasource",
    "Final_Remarks",
    "cgst",
    "sgst",
    "igst",
)
_INVOICE_KEY = ("ctinno", "invoiceno")
_YEAR_KEY = ("FY",)

# Sort order: portal lines before register lines, keys ascending, and the grand total last.
_TOTAL_LAST = f"Final_Remarks = '{labels.GRAND_TOTAL}'"
_REGISTER_LAST = f"Datasource = '{labels.REGISTER}'"
_REPORT_SORT_KEYS = {
    labels.MAIN_OUTPUT: [_REGISTER_LAST, "row_id"],
    labels.AGGREGATION: [_TOTAL_LAST, "Final_Remarks", *_INVOICE_KEY],
    labels.SUMMARY: [_TOTAL_LAST, "Final_Remarks", *_YEAR_KEY],
}


class TotalsMismatchError(RuntimeError):
    """Raised when a report's grand total differs from the total of its source detail rows."""


def detail_report(verdicts: DataFrame) -> DataFrame:
    """Build the ``Main_Output`` report, which lists every line with its verdict."""
    return verdicts.select("row_id", *DETAIL_COLUMNS)


def tax_by_invoice(verdicts: DataFrame, scopes: DataFrame | None = None) -> DataFrame:
    """Build ``Aggregation``: each side's tax by verdict, counterparty and raw invoice number.

    Args:
        verdicts: Reconciled lines.
        scopes: One row of scope columns per reconciliation, when reporting on several at once.
            Each scope gets its own ``GrandTotal`` row, even if it has no lines.
    """
    return _aggregate_tax_by_verdict(verdicts, _INVOICE_KEY, scopes)


def tax_by_year(verdicts: DataFrame, scopes: DataFrame | None = None) -> DataFrame:
    """Build ``Summary``: each side's tax by verdict and fiscal year; see ``tax_by_invoice``."""
    return _aggregate_tax_by_verdict(verdicts, _YEAR_KEY, scopes)


def build_all_reports(
    detail: DataFrame, scopes: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the three reports keyed by name, with the detail report first."""
    return {
        labels.MAIN_OUTPUT: detail,
        labels.AGGREGATION: tax_by_invoice(detail, scopes),
        labels.SUMMARY: tax_by_year(detail, scopes),
    }


def summarize_tax_by_company(verdicts: DataFrame) -> DataFrame:
    """Build a ``Summary`` per company, with line counts and without grand total rows."""
    by_year = verdicts.groupBy("gstin", "Final_Remarks", *_YEAR_KEY)
    return by_year.agg(*_tax_sums_by_side(), count("*").alias("lines"))


def summarize_filings_by_period(portal: DataFrame) -> DataFrame:
    """Aggregate raw portal line counts, taxable value and tax per company and return period."""
    key = (
        coalesce(name, lit(MISSING_PLACEHOLDER)).alias(name)
        for name in ("gstin", "period")
    )
    return portal.groupBy(*key).agg(
        count("*").alias("lines"),
        F.sum(coalesce("taxablevalue", lit(0)))
        .cast(MONEY_TOTAL_TYPE)
        .alias("taxable_total"),
        F.sum(total_tax()).cast(MONEY_TOTAL_TYPE).alias("tax_total"),
    )


def build_report_mailing_list(deviations: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the recipient, totals and mailing status for each company with deviations."""
    deviation_totals = deviations.groupBy("gstin").agg(
        count("*").alias("deviation_lines"), *tax_by_side("totaltax")
    )
    recipient = nullif(trim("report_email"), lit(""))
    addresses = companies.select(
        "gstin",
        "company_name",
        recipient.alias("recipient"),
        when(recipient.isNull(), "no_address").otherwise("ready").alias("status"),
    )
    mailing_list = addresses.join(deviation_totals, "gstin", "right")
    return mailing_list.fillna("unknown_company", "status")


def number_detail_rows(detail: DataFrame, lines: DataFrame) -> DataFrame:
    """Number the detail report of the stacked ``lines`` in one pass; see ``number_report_rows``."""
    return number_by_row_id(detail, lines, "row_no", last=expr(_REGISTER_LAST))


def number_report_rows(report_name: str, report: DataFrame) -> DataFrame:
    """Add ``row_no`` to one of the three reports, following that report's sort order."""
    if report_name == labels.SUMMARY:
        # The summary has at most one row per verdict and year, so a single task can sort it.
        row_number = F.row_number().over(
            Window.orderBy(*get_report_sort_keys(report_name))
        )
        return report.withColumn("row_no", row_number.cast("long"))
    return number_rows(report, RowNumberSpec("row_no", _REPORT_SORT_KEYS[report_name]))


def get_report_sort_keys(report_name: str) -> list[Column]:
    """Return the sort keys for one of the three reports."""
    return [expr(key) for key in _REPORT_SORT_KEYS[report_name]]


def sort_report(table_name: str, table: DataFrame) -> DataFrame:
    """Sort a stored report, by ``request_id`` first if present. Return other tables unchanged."""
    if table_name not in _REPORT_SORT_KEYS:
        return table
    sort_keys = _REPORT_SORT_KEYS[table_name]
    if "request_id" in table.columns:
        sort_keys = [
            "request_id",
            *("record_no" if key == "row_id" else key for key in sort_keys),
        ]
    return table.orderBy(*map(expr, sort_keys))


def check_grand_totals(detail: DataFrame, *reports: DataFrame) -> None:
    """Raise unless every report has one grand total row matching the detail's tax on both sides."""
    expected = [tuple(detail.agg(*_tax_sums_by_side()).first())]
    for report in reports:
        totals = report.filter(has_verdict(labels.GRAND_TOTAL))
        actual = [
            tuple(row)
            for row in totals.select(labels.REGISTER, labels.PORTAL).collect()
        ]
        if actual != expected:
            raise TotalsMismatchError(
                f"a report states {actual}; the detail adds up to {expected}"
            )


def _aggregate_tax_by_verdict(
    verdicts: DataFrame, key: Sequence[str], scopes: DataFrame | None
) -> DataFrame:
    """Compute group and grand totals in one aggregation by exploding each line into both."""
    if scopes is None:
        scopes = verdicts.sparkSession.range(1, numPartitions=1).select()
    group_key = struct("Final_Remarks", *key)
    grand_total_key = struct(
        lit(labels.GRAND_TOTAL).alias("Final_Remarks"),
        *(lit("").alias(name) for name in key),
    )
    exploded = verdicts.select(
        *scopes.columns,
        "Datasource",
        "totaltax",
        inline(array(group_key, grand_total_key)),
    )
    empty_totals = scopes.select("*", inline(array(grand_total_key)))
    return (
        exploded.unionByName(empty_totals, allowMissingColumns=True)
        .groupBy(*scopes.columns, "Final_Remarks", *key)
        .agg(*_tax_sums_by_side())
    )


def _tax_sums_by_side() -> list[Column]:
    return [
        sum_where(is_register_line(), "totaltax").alias(labels.REGISTER),
        sum_where(is_portal_line(), "totaltax").alias(labels.PORTAL),
    ]
