"""Tests that pairing matched lines does not reshuffle the full ledgers."""

from decimal import Decimal

from crossfoot import labels
from crossfoot.operators.diagnostics import explain_matches
from crossfoot.operators.groups import TASK_ROWS_SETTING
from crossfoot.plans.inputs import compute_pooled_verdicts, read_lines
from crossfoot.plans.stages import matched_line_pairs
from tests.made_up import make_ledger_line
from tests.support import (
    append_input_files,
    assert_matches_sql,
    assert_same_rows,
    rows_shuffled,
    settings,
)


def test_only_hot_counterparty_lines_are_reshuffled(spark, tmp_path):
    # The tax IDs are synthetic. The first is a hot key with a sixth of the lines.
    lines = [
        {
            "row_id": row_id,
            "ctinno": f"{0 if row_id < 100 else row_id // 2:015d}",
            "invoiceno": f"A-{row_id + 1}",
            "taxablevalue": Decimal(1000 + row_id),
            "igst": Decimal(100 + row_id),
        }
        for row_id in range(600)
    ]
    data_dir = append_input_files(
        tmp_path, purchase_register=lines, portal_statement=lines
    )
    with settings(spark, {TASK_ROWS_SETTING: 100}):
        pairs_df = matched_line_pairs(spark, data_dir)
        assert assert_matches_sql(pairs_df, data_dir, "matched_line_pairs") == 1200
    assert 1200 < rows_shuffled(pairs_df) < 3 * 1200


def test_pairing_adds_one_sort_for_all_stages(spark, messy_dir):
    def count_sorts(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Sort [")

    baseline_sorts = count_sorts(compute_pooled_verdicts(spark, messy_dir))
    assert count_sorts(matched_line_pairs(spark, messy_dir)) == baseline_sorts + 1


def test_finds_partners_with_any_verdict_and_keeps_one_row_per_unmatched_line(
    spark, tmp_path
):
    register = [
        make_ledger_line(1, "A1", 1000, 180),
        make_ledger_line(1, "A1", 1000, 180),
        make_ledger_line(2, "A2", 7000, 500),
        make_ledger_line(3, "A3", 7000, 5),
        make_ledger_line(4, None, None, None, ctinno=None, invoice_date=None),
    ]
    portal = [
        make_ledger_line(11, "A1", 400, 80),
        make_ledger_line(12, "A1", 600, 100),
        make_ledger_line(13, "A2", 9000, 500),
        make_ledger_line(14, "B8", 7000, 300),
        make_ledger_line(15, "B9", 7000, 205),
        make_ledger_line(16, None, None, None, ctinno=None, invoice_date=None),
    ]
    data_dir = append_input_files(
        tmp_path, purchase_register=register, portal_statement=portal
    )
    exact = labels.MATCHED_EXACT
    by_value = labels.MATCHED_TAXABLE_VALUE
    columns = [
        "Final_Remarks",
        "stage",
        "ordinal",
        "own_tax",
        "partner_row_id",
        "partner_remarks",
    ]
    assert_same_rows(
        explain_matches(read_lines(spark, data_dir)).select("row_id", *columns),
        [
            (1, exact, "match_exact", 1, 180, 11, exact),
            (1, labels.DUPLICATE, None, None, None, None, None),
            (2, exact, "match_exact", 1, 500, 13, exact),
            (3, by_value, "match_taxable_value", 2, 505, 15, by_value),
            (4, labels.INVALID_TAX_ID, None, None, None, None, None),
            (11, exact, "match_exact", 1, 180, 1, exact),
            (12, exact, "match_exact", 2, 180, 1, labels.DUPLICATE),
            (13, exact, "match_exact", 1, 500, 2, exact),
            (14, by_value, "match_taxable_value", 1, 505, 2, exact),
            (15, by_value, "match_taxable_value", 2, 505, 3, by_value),
            (16, labels.INVALID_TAX_ID, None, None, None, None, None),
        ],
    )
