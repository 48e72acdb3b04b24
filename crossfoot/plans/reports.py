"""Jobs that write reconciliation reports for the full ledgers and for each customer company."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from crossfoot import labels
from crossfoot.functions.sides import is_matched
from crossfoot.operators import reports
from crossfoot.operators.reconcile import reconcile
from crossfoot.plans.inputs import (
    compute_company_verdicts,
    compute_pooled_verdicts,
    read_lines,
)
from crossfoot.rules import STANDARD, Rules
from crossfoot.sources.csv_files import read_written_csv, write_csv_per_group
from crossfoot.sources.store import Transaction, Store, partition_location
from crossfoot.sources.tables import read_table

DEVIATIONS = "deviations"
DEVIATION_FILES = "deviation_files"
OUTBOX = "outbox"

# A tax ID may be empty, very long or differ from another only in case. The hash makes the partition
# directory name unique on any file system, and the prefix keeps it human-readable.
_COMPANY_PARTITION_SQL = "concat(left(regexp_replace(gstin, '[^A-Za-z0-9]', ''), 15), '-', left(sha2(gstin, 256), 32))"
_OVERVIEW_COLUMNS = (
    "report",
    "row_no",
    "Final_Remarks",
    "ctinno",
    "invoiceno",
    "FY",
    "Datasource",
    "row_id",
    "totaltax",
    labels.REGISTER,
    labels.PORTAL,
)


def reconcile_detail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Reconcile the two ledgers and write every line with its verdict to ``Main_Output``.

    Companies are pooled, so a line may match or duplicate a line with a different ``gstin``.
    """
    detail = reports.detail_report(compute_pooled_verdicts(spark, data_dir, rules))
    return Store(spark, output_dir).publish(labels.MAIN_OUTPUT, detail)


def report_by_invoice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Write the ``Aggregation`` report, which shows the reconciliation result for each invoice.

    Returns each side's tax per verdict, counterparty and raw invoice number, plus a ``GrandTotal``.
    """
    report = reports.tax_by_invoice(compute_pooled_verdicts(spark, data_dir, rules))
    return Store(spark, output_dir).publish(labels.AGGREGATION, report)


def report_by_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Write the ``Summary`` report, which shows the total tax for each verdict.

    Returns each side's tax per verdict and fiscal year, plus a ``GrandTotal``.
    """
    report = reports.tax_by_year(compute_pooled_verdicts(spark, data_dir, rules))
    return Store(spark, output_dir).publish(labels.SUMMARY, report)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Write all three reports in one transaction so that they always come from the same run.

    Each report is sorted in display order. Nothing is committed unless both grand totals match the
    detail report. Returns the key columns of every written row, with its ``report`` and ``row_no``.
    """
    lines = read_lines(spark, data_dir)
    detail = reports.detail_report(reconcile(lines, rules))
    store = Store(spark, output_dir)
    with store.change() as txn:
        txn.replace(labels.MAIN_OUTPUT, reports.number_detail_rows(detail, lines))
        reports_by_name = reports.build_all_reports(txn.read(labels.MAIN_OUTPUT))
        for name in (labels.AGGREGATION, labels.SUMMARY):
            txn.replace(name, reports.number_report_rows(name, reports_by_name[name]))
        reports.check_grand_totals(*map(txn.read, reports_by_name))
    published = (
        store.read(name).withColumn("report", lit(name)) for name in reports_by_name
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), published
    )
    return combined.select(*_OVERVIEW_COLUMNS)


def customer_deviation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Write the unmatched lines, partitioned by company.

    Companies are reconciled independently, so a partition reveals nothing about other companies and
    can be shared as is. Any existing outbox is dropped because it references stale partitions.
    """
    store = Store(spark, output_dir)
    with store.change() as txn:
        _write_deviations(txn, data_dir, rules)
    return store.read(DEVIATIONS)


def deviation_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Write the deviations partitioned by company, along with an outbox table for a mailer.

    Returns one row per company with its address, metrics and partition location. Only rows with
    status ``ready`` can be sent. Both tables are committed atomically, so the outbox never
    references an incomplete or stale partition.
    """
    store = Store(spark, output_dir)
    with store.change() as txn:
        location = partition_location(
            _write_deviations(txn, data_dir, rules), _COMPANY_PARTITION_SQL
        )
        companies = read_table(spark, data_dir, "companies")
        outbox = reports.build_report_mailing_list(txn.read(DEVIATIONS), companies)
        txn.replace(OUTBOX, outbox.withColumn("report_location", location))
    return store.read(OUTBOX)


def export_deviation_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Export each company's deviations to a single sorted CSV file, ready for delivery.

    The ``deviation_files`` table lists the current files; a rerun replaces all of them atomically.
    Returns the records read back from the files, with their ``file_location`` and ``record_no``.
    """
    deviations = _build_deviations(spark, data_dir, rules)
    with Store(spark, output_dir).change() as txn:
        txn.notes[DEVIATION_FILES], export_dir = txn.new_folder("deviation_csv")
        sort_keys = reports.get_report_sort_keys(labels.MAIN_OUTPUT)
        write_csv_per_group(
            deviations, str(export_dir), expr(_COMPANY_PARTITION_SQL), sort_keys
        )
        records = read_written_csv(spark, str(export_dir), deviations.schema)
        files = records.groupBy("gstin", "file_location").agg(
            count("*").alias("records")
        )
        txn.replace(DEVIATION_FILES, files)
    return records


def _build_deviations(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return reports.detail_report(
        compute_company_verdicts(spark, data_dir, rules).filter(~is_matched())
    )


def _write_deviations(txn: Transaction, data_dir: str, rules: Rules) -> str:
    txn.drop(OUTBOX)
    return txn.replace(
        DEVIATIONS,
        _build_deviations(txn.spark, data_dir, rules),
        _COMPANY_PARTITION_SQL,
    )
