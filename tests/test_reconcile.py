"""Test reconciliation against hand-computed cases and invariants that hold for any ledgers."""

import itertools
from dataclasses import replace
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import col

from crossfoot import CORRECTED, STANDARD, Rules, labels, reconcile, stack_ledgers
from crossfoot.functions.sides import has_verdict
from crossfoot.operators import groups
from crossfoot.operators.reports import detail_report
from crossfoot.plans.inputs import compute_pooled_verdicts, read_lines
from crossfoot.plans.scenarios import reconcile_residual_rounds
from crossfoot.sources.tables import MissingColumnsError
from tests.made_up import BUYER_GSTIN, make_ledger_line
from tests.support import (
    append_input_files,
    assert_matches_sql,
    assert_same_rows,
    settings,
    fetch_sql_rows,
    create_table_df,
)

VERDICT_CODES = {
    labels.INVALID_TAX_ID: "ID",
    labels.DUPLICATE: "DUP",
    labels.MISSING_NUMBER: "NUM",
    labels.NEGATIVE_TAX: "NEG",
    labels.ZERO_TAX: "ZERO",
    labels.EXCESS_IN_PORTAL: "XP",
    labels.EXCESS_IN_REGISTER: "XR",
    labels.REGISTER_ONLY: "ONLY",
    labels.PORTAL_ONLY: "ONLY",
    **{verdict: f"M{verdict[0]}" for verdict in labels.MATCHED},
}

# Each case is (register lines, portal lines, STANDARD verdicts[, CORRECTED verdicts if different]).
# Each line has the format "invoice number,taxable value,tax[,date]".
CASES = {
    "equal": ("A1,1000,180", "A1,1000,180", "M1 / M1"),
    "off by the tolerance": ("A1,1000,180", "A1,1000,190", "M1 / M1"),
    "portal higher": ("A1,1000,180", "A1,1000,191", "XP / XP"),
    "register higher": ("A1,1000,191", "A1,1000,180", "XR / XR"),
    "one line against two": ("A1,2000,360", "A1,1500,270 A1,500,90", "M1 / M1 M1"),
    "number written otherwise": ("INV/007/2018-19,1000,180", "7,1000,180", "M2 / M2"),
    "same taxable value": ("A1,1000,180", "B2,1000,180", "M3 / M3"),
    "same invoice tax": ("A1,1000,180", "B2,1500,180", "M4 / M4"),
    "the year balances": ("A1,1000,100 A2,2000,200", "B9,2900,295", "M5 M5 / M5"),
    "register only": ("A1,1000,180", "", "ONLY / "),
    "portal only": ("", "A1,1000,180", " / ONLY"),
    "exact copy": ("A1,1000,180 A1,1000,180", "A1,1000,180", "M1 DUP / M1"),
    "normalised copy": ("A-1,1000,180 A/1,1000,180", "A-1,1000,180", "M1 DUP / M1"),
    "negative tax": ("A1,1000,-180", "", "ZERO / ", "NEG / "),
    "missing number": ("0,1000,180", "", "ZERO / ", "NUM / "),
    "no tax": ("A1,1000,0", "A1,1000,0", "ZERO / ZERO"),
    "a surplus line faces a multiple": (
        "A1,100,100 A1,200,100 A1,300,100 A9,900,900",
        "A1,250,150 A1,350,150",
        "M1 M1 XP ONLY / M1 M1",
        "M1 M1 M1 ONLY / M1 M1",
    ),
    "stage 1 ignores the year": (
        "A1,1000,180,2018-03-31",
        "A1,1000,180,2018-04-01",
        "M1 / M1",
    ),
    "one year matches another": (
        "A1,1000,180,2017-06-15 A2,3000,180",
        "A1,1000,180,2017-06-15",
        "M1 M5 / M1",
        "M1 ONLY / M1",
    ),
    "the mean of years is not rounded": (
        "A1,10,100,2017-06-15 A2,20,101 A3,30,111,2019-06-15 A4,40,110,2020-06-15",
        "A1,10,100,2017-06-15 A2,20,101",
        "M1 M1 ONLY M5 / M1 M1",
        "M1 M1 ONLY ONLY / M1 M1",
    ),
    "half rounds to even": ("A1,1000,180.50", "A1,1000,191", "XP / XP"),
    "excess found by stage 2": ("INV-5,1000,180", "5,1000,300", "XP / XP"),
    "matched lines inflate stage 3": (
        "A1,1000,180 A2,1000,180",
        "A1,1200,180 B7,1000,180",
        "M1 M4 / M1 M4",
        "M1 M3 / M1 M3",
    ),
    "numbers without digits": ("ABC,1000,180", "XYZ,5000,185", "M2 / M2", "M5 / M5"),
    "unknown years pool": (
        "A1,1000,180,2015-06-15",
        "B2,1000,180,2022-06-15",
        "M3 / M3",
        "ONLY / ONLY",
    ),
    "a counterpart without tax": ("A1,1000,5", "A1,1000,0", "ONLY / ZERO"),
}


def collect_verdicts(spark, register, portal, rules=STANDARD):
    lines_df = stack_ledgers(
        create_table_df(spark, "purchase_register", register),
        create_table_df(spark, "portal_statement", portal),
    )
    return sorted(detail_report(reconcile(lines_df, rules)).collect())


def format_verdict_codes(verdicts):
    return " / ".join(
        " ".join(
            VERDICT_CODES[line.Final_Remarks]
            for line in verdicts
            if line.Datasource == side
        )
        for side in (labels.REGISTER, labels.PORTAL)
    )


@pytest.fixture(scope="module")
def worked_cases(spark):
    """Reconcile all cases in one pair of ledgers, isolating each under its own counterparty."""
    tax_ids = {name: f"27CASES{index:04d}A1Z5" for index, name in enumerate(CASES)}
    ledgers, row_ids = ([], []), itertools.count()
    for name, case in CASES.items():
        for ledger, ledger_spec in zip(ledgers, case):
            for line in ledger_spec.split():
                invoice_number, value, tax, invoice_date = f"{line},2018-06-15".split(
                    ","
                )[:4]
                overrides = {"ctinno": tax_ids[name], "invoice_date": invoice_date}
                ledger.append(
                    make_ledger_line(
                        next(row_ids), invoice_number, value, tax, **overrides
                    )
                )
    results = {
        rules: collect_verdicts(spark, *ledgers, rules)
        for rules in (STANDARD, CORRECTED)
    }
    return {
        (name, rules): format_verdict_codes(
            [line for line in verdicts if line.ctinno == tax_ids[name]]
        )
        for name in CASES
        for rules, verdicts in results.items()
    }


@pytest.mark.parametrize("name", CASES)
def test_case_returns_expected_verdicts(worked_cases, name):
    assert worked_cases[name, STANDARD] == CASES[name][2]
    assert worked_cases[name, CORRECTED] == CASES[name][-1]


def test_invalid_tax_id_overrides_match_and_different_rate_is_not_duplicate(spark):
    invalid_id_line = make_ledger_line(1, "A1", 1000, 180, ctinno="27SELLR0001A1Z")
    portal = [
        make_ledger_line(2, "A2", 500, 90),
        make_ledger_line(3, "A2", 500, 90, rate=Decimal(12)),
    ]
    verdicts = collect_verdicts(
        spark,
        [invalid_id_line, make_ledger_line(2, "A2", 1000, 180)],
        [invalid_id_line, *portal],
    )
    assert format_verdict_codes(verdicts) == "ID M1 / ID M1 M1"


def test_applies_custom_rules(spark):
    rules = replace(
        CORRECTED, tolerance=50, year_start_month=1, year_tokens=("/FY24", "/2024")
    )
    register = [make_ledger_line(1, "7/2024", 1000, 180, invoice_date="2024-02-01")]
    portal = [make_ledger_line(1, "7", 1200, 230, invoice_date="2024-12-01")]
    assert (
        format_verdict_codes(collect_verdicts(spark, register, portal, rules))
        == "M2 / M2"
    )


def test_maximum_amounts_do_not_overflow(spark):
    max_amount = Decimal("9999999999999999.99")
    register = [
        make_ledger_line(n, "A1", n, max_amount, cgst=max_amount, sgst=max_amount)
        for n in range(21)
    ]
    verdicts = collect_verdicts(spark, register, register[:20])
    assert format_verdict_codes(verdicts) == "M3 " * 20 + "XP /" + " M3" * 20


@pytest.mark.parametrize("setting", [{"tolerance": -1}, {"year_start_month": 13}])
def test_invalid_rules_raise_value_error(setting):
    with pytest.raises(ValueError):
        Rules(**setting)


def test_missing_column_error_names_the_column(spark):
    register_df = create_table_df(spark, "purchase_register", []).drop("sgst")
    with pytest.raises(
        MissingColumnsError, match=r"register lacks the columns \['sgst'\]"
    ):
        stack_ledgers(register_df, create_table_df(spark, "portal_statement", []))


def test_single_company_run_matches_multi_company_run(spark, messy_dir):
    repartitioned_df = read_lines(spark, messy_dir).repartition(5, "igst")
    single_company_df = detail_report(
        reconcile(repartitioned_df.filter(col("gstin") == BUYER_GSTIN))
    )
    all_rows = fetch_sql_rows(messy_dir, "reconcile_by_company")
    assert_same_rows(
        single_company_df,
        (tuple(line.values()) for line in all_rows if line["gstin"] == BUYER_GSTIN),
    )


def test_ledger_matches_itself(spark, messy):
    register_df = create_table_df(
        spark, "purchase_register", messy["purchase_register"]
    )
    portal = [line | {"rate": None} for line in messy["purchase_register"]]
    verdicts_df = reconcile(
        stack_ledgers(register_df, create_table_df(spark, "portal_statement", portal))
    )
    is_expected = has_verdict(
        labels.MATCHED_EXACT, labels.INVALID_TAX_ID, labels.DUPLICATE, labels.ZERO_TAX
    )
    assert verdicts_df.filter(~is_expected).isEmpty()


def test_physical_plan_has_one_shuffle_and_no_joins_or_python_udfs(
    spark, messy_dir, capsys
):
    detail_report(compute_pooled_verdicts(spark, messy_dir)).explain("formatted")
    plan_tree, plan_details = capsys.readouterr().out.split("\n\n", 1)
    assert plan_tree.count("Exchange") == 1
    assert not any(
        operator in plan_tree for operator in ("Join", "Cartesian", "Python", "Arrow")
    )
    assert "customer_name" not in plan_details


def test_skewed_counterparty_with_distinct_invoices_uses_two_checkpoints(
    spark, tmp_path
):
    register = [
        make_ledger_line(
            n, f"A{n}", 1000 + n, 100 + 20 * n, invoice_date=f"{2016 + n % 5}-06-15"
        )
        for n in range(50)
    ]
    data_dir = append_input_files(
        tmp_path, purchase_register=register, portal_statement=register[7:]
    )
    with (
        settings(spark, {groups.TASK_ROWS_SETTING: 25}),
        mock.patch.object(
            groups, "checkpoint", wraps=groups.checkpoint
        ) as checkpoint_spy,
    ):
        verdicts_df = detail_report(compute_pooled_verdicts(spark, data_dir))
    assert checkpoint_spy.call_count == 2
    assert_matches_sql(verdicts_df, data_dir, "reconcile_detail")


def test_residual_rounds_match_rerunning_job_on_unreconciled_lines(
    spark, data_dir, tmp_path
):
    ledgers = {side: [] for side in (labels.REGISTER, labels.PORTAL)}
    for line in fetch_sql_rows(data_dir, "stacked_lines"):
        ledgers[line["Datasource"]].append(line)
    expected, residual_dir = {}, data_dir
    for round_number in itertools.count(1):
        verdicts = fetch_sql_rows(residual_dir, "reconcile_detail")
        for line in verdicts:
            key, verdict = (line["Datasource"], line["row_id"]), line["Final_Remarks"]
            first_round = expected.get(key, (line["totaltax"], verdict))[:2]
            expected[key] = (
                *first_round,
                verdict,
                round_number if verdict in labels.MATCHED else None,
            )
        if round_number > 1 and not any(
            line["Final_Remarks"] in labels.MATCHED for line in verdicts
        ):
            break
        register, portal = (
            [
                line
                for line in lines
                if expected[side, line["row_id"]][2] in labels.UNRECONCILED
            ]
            for side, lines in ledgers.items()
        )
        round_dir = tmp_path / str(round_number)
        residual_dir = append_input_files(
            round_dir, purchase_register=register, portal_statement=portal
        )
    assert round_number > 2
    assert_same_rows(
        reconcile_residual_rounds(spark, data_dir),
        (key + values for key, values in expected.items()),
    )
