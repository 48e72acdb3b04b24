"""Tests that reconciliation scales to larger ledgers by adding tasks while task size stays bounded."""

import re
import zlib

import pytest
from pyspark.sql.functions import spark_partition_id

from crossfoot.jobs import JOBS
from crossfoot.operators.cleaning import rank_exact_copies
from crossfoot.plain_sql import statement_files
from crossfoot.sources.scratch import checkpoint
from tests.support import append_input_files, assert_matches_sql, settings

SORT_ROWS = 60
RECONCILING_JOBS = [
    "claimable_credit",
    "apply_match_reviews",
    "customer_deviation_report",
    "deviation_outbox",
    "export_deviation_files",
    "reconcile_by_company",
    "unusual_invoice_scores",
    "stream_live_summary",
    "assign_open_invoices",
    "combined_invoice_candidates",
    "nearest_amount_candidates",
    "open_invoice_aging",
    "settle_many_to_many",
    "similar_number_candidates",
    "deviation_clusters",
    "audit_sample",
    "monthly_tax_position",
    "top_unfiled_counterparties",
]


@pytest.fixture(scope="module")
def many_companies_dir(tmp_path_factory, messy):
    def assign_company(line):
        return line | {
            "gstin": f"company {zlib.crc32(str(line['invoice_date']).encode()) % 40}"
        }

    sides = ("purchase_register", "portal_statement")
    ledgers = {side: [assign_company(line) for line in messy[side]] for side in sides}
    return append_input_files(tmp_path_factory.mktemp("companies"), **messy | ledgers)


@pytest.fixture
def task_sizes(monkeypatch):
    """Record the row count of each input partition to a reconciliation's first sort."""
    sizes = []

    def record_sizes_and_rank(lines_df, groups):
        sizes.extend(
            size for _, size in lines_df.groupBy(spark_partition_id()).count().collect()
        )
        return rank_exact_copies(lines_df, groups)

    monkeypatch.setattr(
        "crossfoot.operators.matching.rank_exact_copies", record_sizes_and_rank
    )
    return sizes


@pytest.mark.parametrize("name", RECONCILING_JOBS)
def test_rows_per_sort_task_are_bounded(spark, many_companies_dir, task_sizes, name):
    with settings(spark, {"spark.crossfoot.sortRows": SORT_ROWS}):
        result_df = JOBS[name](spark, many_companies_dir)
        if name in statement_files():
            assert_matches_sql(result_df, many_companies_dir, name)
    assert sum(task_sizes) > 10 * SORT_ROWS
    assert max(task_sizes) <= 3 * SORT_ROWS


@pytest.mark.parametrize("name", ["assign_open_invoices", "similar_number_candidates"])
def test_probe_join_uses_sort_merge_instead_of_broadcast(
    spark, messy_dir, monkeypatch, capsys, name
):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    monkeypatch.setattr(
        "crossfoot.operators.similarity.checkpoint", explain_and_checkpoint
    )
    assert JOBS[name](spark, messy_dir).count() > 0
    assert re.findall(r"(\w+Join) \[probe#", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]
