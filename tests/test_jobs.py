"""Tests that jobs match their plain SQL statements and handle empty tables."""

import re

import pytest

from crossfoot.jobs import JOBS
from crossfoot.plain_sql import statement_files
from tests.support import (
    SMALL_TASK_CONF,
    assert_matches_sql,
    assert_same_rows,
    run_checks_concurrently,
    settings,
)

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]

# Expected row counts for jobs that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "report_by_invoice": 1,
    "report_by_year": 1,
    "publish_reports": 2,
    "match_key_overlap": 5,
    "match_funnel": 10,
}


@pytest.fixture(scope="module")
def messy_runs(request, spark, messy_dir):
    return run_checks_concurrently(
        request,
        lambda name: assert_matches_sql(JOBS[name](spark, messy_dir), messy_dir, name),
    )


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_checks_concurrently(
        request, lambda name: len(JOBS[name](spark, empty_dir).collect())
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_messy_tables(messy_runs, name):
    assert messy_runs[name].result() > 0


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_detail",
        "reconcile_corrected",
        "reconcile_uploads",
        "page_element_count",
    ],
)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, name) > 0


@pytest.fixture(scope="module")
def split_runs(request, spark, messy_dir):
    def run_job(name):
        result_df = JOBS[name](spark, messy_dir)
        if name in JOBS_WITH_SQL:
            return assert_matches_sql(result_df, messy_dir, name)
        return result_df.collect()

    with settings(spark, SMALL_TASK_CONF):
        return run_checks_concurrently(request, run_job)


@pytest.mark.parametrize(
    "name",
    [
        "matched_line_pairs",
        "reconcile_corrected",
        "mark_duplicates",
        "credit_note_offsets",
        "tolerance_sweep",
        "verdict_history",
        "rule_change_impact",
        "reconcile_by_company",
    ],
)
def test_job_matches_sql_when_groups_are_split(split_runs, name):
    assert split_runs[name].result() > 0


@pytest.mark.parametrize(
    "name", ["reconcile_residual_rounds", "unusual_invoice_scores"]
)
def test_job_returns_same_rows_when_groups_are_split(
    spark, messy_dir, split_runs, name
):
    assert_same_rows(split_runs[name].result(), JOBS[name](spark, messy_dir).collect())


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(empty_runs, name):
    assert empty_runs[name].result() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", ["top_unfiled_counterparties", "audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, messy_dir, capsys, name):
    JOBS[name](spark, messy_dir).explain()
    assert re.search("WindowGroupLimit .* Partial", capsys.readouterr().out)
