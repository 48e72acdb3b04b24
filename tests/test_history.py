"""Tests that replaying past reconciliations avoids unnecessary shuffles. All data is synthetic."""

from datetime import date, datetime
from unittest import mock

from crossfoot import CORRECTED, labels, reconcile
from crossfoot.operators import groups
from crossfoot.operators.scenarios import build_verdict_history
from crossfoot.plans.inputs import read_lines
from crossfoot.plans.scenarios import verdict_history
from tests.made_up import make_ledger_line
from tests.support import (
    append_input_files,
    assert_matches_sql,
    assert_same_rows,
    rows_shuffled,
    settings,
)


def test_lines_are_cleaned_and_filtered_before_shuffle(spark, tmp_path, capsys):
    lines = [
        make_ledger_line(n, f"A{n}", 1000, 180, loaded_at=datetime(2020 + n % 4, 4, 1))
        for n in range(40)
    ]
    data_dir = append_input_files(
        tmp_path, purchase_register=lines, portal_statement=lines
    )
    history_df = verdict_history(spark, data_dir)
    history_df.explain("formatted")
    (exchange_node,) = (
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    )
    assert not any(
        name in exchange_node for name in ("invoice_date", "loaded_at", "igst", "_New1")
    )
    assert_matches_sql(history_df, data_dir, "verdict_history")
    assert rows_shuffled(history_df) == 40


def test_history_handles_null_malformed_and_duplicate_lines(spark, tmp_path):
    just_before_cutoff = {"loaded_at": datetime(2022, 3, 31, 23, 59, 59)}
    register = [
        make_ledger_line(1, "A1", 1000, 180),
        make_ledger_line(2, None, None, None, ctinno=None, invoice_date=None),
        make_ledger_line(3, "A3", 500, 90, loaded_at=None),
        *[make_ledger_line(4, "", 700, 40, invoice_date="soon", **just_before_cutoff)]
        * 2,
    ]
    portal = [
        make_ledger_line(1, "A1", 1000, 180, rate=None, loaded_at=datetime(2020, 4, 1))
    ]
    data_dir = append_input_files(
        tmp_path, purchase_register=register, portal_statement=portal
    )
    booked_cutoff, filed_cutoff, last_cutoff = (
        date(year, 4, 1) for year in (2019, 2021, 2022)
    )
    assert_same_rows(
        verdict_history(spark, data_dir),
        [
            (labels.REGISTER, 1, booked_cutoff, filed_cutoff, labels.REGISTER_ONLY),
            (labels.REGISTER, 1, filed_cutoff, None, labels.MATCHED_EXACT),
            (labels.REGISTER, 2, booked_cutoff, None, labels.INVALID_TAX_ID),
            (labels.REGISTER, 4, last_cutoff, last_cutoff, labels.DUPLICATE),
            (labels.REGISTER, 4, last_cutoff, None, labels.REGISTER_ONLY),
            (labels.PORTAL, 1, filed_cutoff, None, labels.MATCHED_EXACT),
        ],
    )
    assert verdict_history(spark, data_dir, cutoffs=[]).isEmpty()


def test_hot_counterparty_is_replicated_late_without_reshuffling_other_lines(
    spark, tmp_path
):
    # The first tax ID has a sixth of the lines, and every line is loaded before all five cutoffs.
    lines = [
        make_ledger_line(
            n, f"A{n + 1}", 1000 + n, 100 + n, loaded_at=datetime(2018, 1, 1)
        )
        | {"ctinno": f"{0 if n < 100 else n // 2:015d}"}
        for n in range(600)
    ]
    data_dir = append_input_files(
        tmp_path, purchase_register=lines, portal_statement=lines
    )
    with (
        settings(spark, {groups.TASK_ROWS_SETTING: 100}),
        mock.patch.object(
            groups, "checkpoint", wraps=groups.checkpoint
        ) as checkpoint_spy,
    ):
        history_df = verdict_history(spark, data_dir)
    assert assert_matches_sql(history_df, data_dir, "verdict_history") == 1200
    checkpointed_dfs = (call.args[0] for call in checkpoint_spy.call_args_list)
    replicated_hot_rows = 200 * 5
    assert (
        sum(map(rows_shuffled, [*checkpointed_dfs, history_df]))
        < 1200 + 5 * replicated_hot_rows
    )


def test_current_verdicts_match_reconciliation_with_same_rules(spark, messy_dir):
    lines_df = read_lines(spark, messy_dir, keep=["loaded_at"])
    history_df = build_verdict_history(
        lines_df, [date(2030, 1, 1), date(2020, 1, 1)], CORRECTED
    )
    columns = ["Datasource", "row_id", "Final_Remarks"]
    expected = reconcile(lines_df, CORRECTED).select(columns).collect()
    assert_same_rows(history_df.filter("valid_to IS NULL").select(columns), expected)
