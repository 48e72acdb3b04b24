"""Tests that sketches meet their error bounds and audit sampling is unbiased and deterministic."""

from collections import Counter, defaultdict

import pytest

from crossfoot.operators.diagnostics import stratified_sample
from crossfoot.operators.invoices import (
    estimate_difference_quantiles,
    estimate_distinct,
)
from crossfoot.plans import audits
from tests.support import assert_same_rows, fetch_sql_rows


def assert_quantiles_within_tolerance(estimates, differences):
    assert len(estimates) == 5 * len(differences)
    for direction, percentile, invoice_count, estimate in estimates:
        assert invoice_count == len(differences[direction])
        ranked = enumerate(sorted(differences[direction]), start=1)
        rank_tolerance = invoice_count / 1000 + 1
        assert estimate in {
            value
            for rank, value in ranked
            if abs(rank - invoice_count * percentile / 100) <= rank_tolerance
        }


def test_approx_quantiles_on_messy_ledgers(spark, messy_dir):
    differences = defaultdict(list)
    for row in fetch_sql_rows(messy_dir, "invoice_comparison"):
        if row["register_tax"] and row["portal_tax"] and row["difference"]:
            direction = "register_higher" if row["difference"] > 0 else "portal_higher"
            differences[direction].append(abs(row["difference"]))
    assert_quantiles_within_tolerance(
        audits.approx_difference_quantiles(spark, messy_dir).collect(), differences
    )


def test_approx_quantiles_on_large_input(spark):
    comparison_df = spark.range(1, 200_000).selectExpr(
        "1 AS register_tax", "1 AS portal_tax", "id * id % 1000003 AS difference"
    )
    differences = {"register_higher": [n * n % 1_000_003 for n in range(1, 200_000)]}
    assert_quantiles_within_tolerance(
        estimate_difference_quantiles(comparison_df).collect(), differences
    )


def test_approx_distinct_counts_on_messy_ledgers(spark, messy_dir):
    invoices_by_group = defaultdict(list)
    for line in fetch_sql_rows(messy_dir, "prepare_ledger"):
        for year in (line["FY"], "all"):
            invoice_key = line["ctinno"], line["invoiceno"]
            invoices_by_group[line["Datasource"], line["gstin"], year].append(
                invoice_key
            )
    rows = audits.approx_distinct_invoices(spark, messy_dir).collect()
    estimates = {row[:3]: row for row in rows}
    assert estimates.keys() == invoices_by_group.keys()
    for key, invoices in invoices_by_group.items():
        assert estimates[key].lines == len(invoices)
        assert estimates[key].counterparties == pytest.approx(
            len(dict(invoices)), abs=1
        )
        assert estimates[key].invoices == pytest.approx(len(set(invoices)), abs=2)


def test_approx_distinct_counts_on_large_input(spark):
    lines_df = spark.range(300_000).selectExpr(
        "'Portal' AS Datasource",
        "'0' AS gstin",
        "string(id div 150000) AS FY",
        "string(id % 50000) AS ctinno",
        "string(id div 50000) AS invoiceno",
    )
    overall = estimate_distinct(lines_df).filter("FY = 'all'").first()
    assert overall.counterparties == pytest.approx(50_000, rel=0.03)
    assert overall.invoices == pytest.approx(300_000, rel=0.03)


def test_sample_has_exact_stratum_sizes_and_weights(spark, messy_dir):
    lines = fetch_sql_rows(messy_dir, "reconcile_by_company")
    stratum_sizes = Counter((line["gstin"], line["Final_Remarks"]) for line in lines)
    sample_df = audits.audit_sample(spark, messy_dir)
    source_columns = sample_df.columns[:-2]
    sampled_rows = sample_df.collect()
    assert Counter((row.gstin, row.Final_Remarks) for row in set(sampled_rows)) == {
        stratum: min(size, 5) for stratum, size in stratum_sizes.items()
    }
    assert {row[:-2] for row in sampled_rows} <= {
        tuple(map(line.get, source_columns)) for line in lines
    }
    assert all(
        row.stratum_lines == stratum_sizes[row.gstin, row.Final_Remarks]
        for row in sampled_rows
    )
    assert sum(row.weight for row in sampled_rows) == pytest.approx(len(lines))


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    lines_df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, 'Invoice', 'Portal') AS Datasource",
        "id div 2 AS row_id",
        "string(id div 20) AS gstin",
        *(f"'' AS {name}" for name in ("Final_Remarks", "ctinno", "invoiceno")),
        "id % 20 AS totaltax",
    )
    sampled_rows = stratified_sample(lines_df).collect()
    counts_by_position = Counter(row.totaltax for row in sampled_rows)
    assert all(200 < counts_by_position[position] < 300 for position in range(20))
    assert_same_rows(
        stratified_sample(lines_df.repartition(3, "totaltax")), sampled_rows
    )
