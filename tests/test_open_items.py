"""Test match suggestions for open invoices against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from crossfoot import labels
from crossfoot.operators import subset_sums
from crossfoot.operators.closest_pairs import assign_pairs
from crossfoot.operators.combinations import find_combinations
from crossfoot.operators.groups import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from crossfoot.operators.open_invoices import PAIR_KEY
from crossfoot.operators.settlement import settle_invoices
from crossfoot.operators.spread_sums import SpreadSums
from crossfoot.operators.subset_sums import balanced_sets
from crossfoot.plans import open_items
from crossfoot.plans.counterparties import counterparty_identity_groups
from crossfoot.sources.scratch import CHECKPOINT_SETTING
from tests import support
from tests.brute_force import cheapest_first, find_connected_components
from tests.support import (
    assert_same_rows,
    create_df,
    count_parquet_rows,
    fetch_sql_rows,
)

SIDES = (labels.REGISTER, labels.PORTAL)
SIGN_BY_SIDE = {labels.REGISTER: 1, labels.PORTAL: -1}


def create_open_invoices_df(spark, rows):
    """Create an open invoices DataFrame from ``(side, id, counterparty, day offset, tax)`` rows."""
    schema = (
        "Datasource string, invoice_id long, ctinno string, invoice_date date, open_tax long, "
        "gstin string, invoiceno string"
    )
    start_date = date(2018, 1, 1)
    dated_rows = (
        (
            side,
            invoice_id,
            party,
            None if day is None else start_date + timedelta(day),
            tax,
            "",
            "",
        )
        for side, invoice_id, party, day, tax in rows
    )
    default_columns = {"invoiceno_New1": lit(""), "FY": lit("0")}
    return create_df(spark, schema, dated_rows).withColumns(default_columns)


def assert_settlements_balance(settled):
    assert len({(row.Datasource, row.invoice_id) for row in settled}) == len(settled)
    rows_by_settlement = defaultdict(list)
    for row in settled:
        rows_by_settlement[row.settlement_id].append(row)
    for settlement_id, members in rows_by_settlement.items():
        gap = sum(SIGN_BY_SIDE[row.Datasource] * row.open_tax for row in members)
        assert abs(gap) <= 10
        assert {(row.set_gap, row.set_invoices) for row in members} == {
            (gap, len(members))
        }
        assert {row.Datasource for row in members} == set(SIDES)
        assert len({(row.gstin, row.ctinno) for row in members}) == 1
        assert (
            min((row.Datasource, row.invoice_id) for row in members)[1] == settlement_id
        )


def test_assignment_selects_smallest_tax_gap_first(spark, data_dir):
    candidates, evidence = {}, {}
    candidate_queries = {
        "number": "similar_number_candidates",
        "amount": "nearest_amount_candidates",
    }
    for match_type, query_name in candidate_queries.items():
        for row in fetch_sql_rows(data_dir, query_name):
            pair = row["register_invoice_id"], row["portal_invoice_id"]
            evidence[pair] = "both" if pair in evidence else match_type
            candidates[pair] = row["gstin"], row["ctinno"], row["tax_gap"]
    expected_pairs = cheapest_first(
        (abs(fields[-1]), *pair) for pair, fields in candidates.items()
    )
    assert len(expected_pairs) < len(candidates)
    assert_same_rows(
        open_items.assign_open_invoices(spark, data_dir),
        ((*pair, *candidates[pair], evidence[pair]) for pair in expected_pairs),
    )


@pytest.mark.parametrize("crowd", [3, 1000])
def test_combinations_match_brute_force_search(spark, crowd):
    rng = random.Random(17)
    taxes = [1, 2, 5, 50, 50, 100, 128, 256, 4000] * 4 + rng.sample(range(1, 300), 12)
    rows = [
        (side, invoice_id, rng.choice("aab"), rng.randrange(100), rng.choice(taxes))
        for side in SIDES
        for invoice_id in range(70)
    ]
    expected = []
    for side, invoice_id, party, day, tax in rows:
        opposite_rows = [row for row in rows if row[0] != side and row[2] == party]
        tax_by_id = {row[1]: row[4] for row in opposite_rows if abs(row[3] - day) <= 30}
        pairs = itertools.combinations(tax_by_id, 2)
        gaps = (
            (tax - tax_by_id[id_a] - tax_by_id[id_b], id_a, id_b)
            for id_a, id_b in pairs
        )
        within_tolerance = [
            (abs(gap), *ids, gap) for gap, *ids in gaps if abs(gap) <= 10
        ]
        if within_tolerance:
            expected.append((side, invoice_id, tax, *min(within_tolerance)[1:]))
    undated_rows = [(side, -1, "a", None, 50) for side in SIDES]
    assert_same_rows(
        find_combinations(
            create_open_invoices_df(spark, rows + undated_rows), crowd=crowd
        ),
        expected,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-90, 90).filter(bool), max_size=9), st.integers(0, 10))
def test_balanced_sets_clear_at_least_as_much_as_best_single_subset(amounts, tolerance):
    def is_balanced(subset):
        return abs(sum(subset)) <= tolerance and min(subset) < 0 < max(subset)

    matches, exhaustive = balanced_sets(Counter(amounts), tolerance)
    sets = [
        list(Counter(match.copies).elements())
        for match in matches
        for _ in range(match.times)
    ]
    used_amounts = sum(sets, [])
    assert exhaustive and Counter(used_amounts) <= Counter(amounts)
    assert all(map(is_balanced, sets))
    subsets = (
        subset
        for size in range(2, 10)
        for subset in itertools.combinations(amounts, size)
    )
    best_total = max(
        (sum(map(abs, subset)) for subset in subsets if is_balanced(subset)), default=0
    )
    assert sum(map(abs, used_amounts)) >= best_total


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3000, 3000).filter(bool), min_size=25, max_size=50))
def test_balanced_sets_reach_bitset_subset_sum_bound_on_large_inputs(amounts):
    reachable_sums = {True: 1, False: 1}
    for amount in amounts:
        reachable_sums[amount > 0] |= reachable_sums[amount > 0] << abs(amount)
    register_sums, portal_sums = reachable_sums.values()
    best_total = (
        max(
            register_sums >> gap & portal_sums | register_sums & portal_sums >> gap
            for gap in range(11)
        ).bit_length()
        - 1
    )
    sets, exhaustive = balanced_sets(Counter(amounts), 10)
    assert all(abs(sum(Counter(match.copies).elements())) <= 10 for match in sets)
    assert exhaustive and sum(match.cleared() for match in sets) >= 2 * best_total


def test_distributed_subset_sum_search_matches_in_memory_search(spark, monkeypatch):
    rng = random.Random(3)
    amount_counts = Counter(
        sign * rng.randrange(1, 20_000) for sign in (1, -1) for _ in range(30)
    )
    expected, _ = balanced_sets(amount_counts, 10)
    monkeypatch.setattr(subset_sums, "MAX_RANGES", 500)
    assert balanced_sets(amount_counts, 10) == ([], False)
    sets = subset_sums.search(amount_counts, 10, partial(SpreadSums, spark))
    assert sets and sets == expected
    assert all(abs(sum(Counter(match.copies).elements())) <= 10 for match in sets)


def test_settles_counterparty_whose_subset_sums_exceed_max_ranges(spark, monkeypatch):
    monkeypatch.setattr(subset_sums, "MAX_RANGES", 20)
    rng = random.Random(7)
    portal_taxes = [rng.randrange(10_000, 200_000) for _ in range(8)]
    rows = [
        (labels.PORTAL, invoice_id, "wide", 1, tax)
        for invoice_id, tax in enumerate(portal_taxes)
    ]
    rows.append((labels.REGISTER, 50, "wide", 1, sum(portal_taxes[:4]) + 3))
    rows += [(side, 60, "plain", 1, 180) for side in SIDES]
    settled = settle_invoices(create_open_invoices_df(spark, rows)).collect()
    assert_settlements_balance(settled)
    assert sorted(row.invoice_id for row in settled) == [0, 1, 2, 3, 50, 60, 60]
    assert all(row.exhaustive for row in settled)


def test_settlement_clears_injected_sets_among_unrelated_invoices(spark):
    rng, ids = random.Random(23), itertools.count()
    rows, expected_totals = [], {}
    for case in itertools.product([(1, 2), (1, 3), (2, 3)], [40, 100, 1000], range(5)):
        (register_count, portal_count), noise_count, _ = case
        portal_taxes = [
            rng.randrange(1000, 500_000) for _ in range(portal_count + noise_count)
        ]
        total = expected_totals[str(case)] = sum(portal_taxes[:portal_count])
        split_points = [0, *rng.sample(range(1, total), register_count - 1), total]
        register_taxes = [
            end - start for start, end in itertools.pairwise(split_points)
        ]
        for side, taxes in zip(SIDES, (register_taxes, portal_taxes)):
            rows += [
                (side, next(ids), str(case), rng.randrange(900), tax) for tax in taxes
            ]
    settled = settle_invoices(create_open_invoices_df(spark, rows)).collect()
    assert_settlements_balance(settled)
    cleared_totals = Counter()
    for row in settled:
        cleared_totals[row.ctinno] += row.open_tax * (row.Datasource == labels.REGISTER)
    assert cleared_totals == expected_totals
    assert all(row.exhaustive for row in settled)


@pytest.mark.usefixtures("tiny_tasks")
def test_many_equal_amount_invoices_are_settled_one_to_one(spark):
    rows = [(side, n, "rent", n % 90, 180) for side in SIDES for n in range(3000)]
    rows += [(labels.PORTAL, 5000 + n, "rent", 1, 70) for n in range(1000)]
    rows.append((labels.REGISTER, 5000, "rent", 1, 70_000))
    settled = settle_invoices(create_open_invoices_df(spark, rows)).collect()
    assert_settlements_balance(settled)
    assert Counter(row.set_invoices for row in settled) == {2: 6000, 1001: 1001}


@pytest.mark.parametrize("task_rows", [DEFAULT_TASK_ROWS, 100])
def test_assignment_matches_sequential_greedy_matching(spark, task_rows):
    rng = random.Random(5)
    taxes = [100] * 20 + [*range(90, 140), 500, 505, 9000]
    register, portal = (
        [
            (side, n, "aaab"[n % 4], rng.randrange(200), rng.choice(taxes))
            for n in range(150)
        ]
        for side in SIDES
    )
    candidates = {}
    for (_, register_id, party, day, tax), (
        _,
        portal_id,
        *portal_fields,
    ) in itertools.product(register, portal):
        number_matches = register_id % 60 == portal_id % 60
        amount_matches = (
            abs(day - portal_fields[1]) <= 30 and abs(tax - portal_fields[2]) <= 10
        )
        if party == portal_fields[0] and (number_matches or amount_matches):
            evidence = (
                "amount"
                if not number_matches
                else "both" if amount_matches else "number"
            )
            candidates[register_id, portal_id] = (
                "",
                party,
                tax - portal_fields[2],
                evidence,
            )
    expected_pairs = cheapest_first(
        (abs(fields[2]), *pair) for pair, fields in candidates.items()
    )
    invoice_number = expr("repeat(string(10 + invoice_id % 60), 2)")
    invoices_df = create_open_invoices_df(spark, register + portal).withColumn(
        "invoiceno_New1", invoice_number
    )
    with support.settings(spark, {TASK_ROWS_SETTING: task_rows}):
        assert_same_rows(
            assign_pairs(invoices_df),
            ((*pair, *candidates[pair]) for pair in expected_pairs),
        )


def test_many_equal_amount_invoices_are_assigned_without_materialising_all_pairs(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    rows = [(side, n, "rent", n % 30, 180) for side in SIDES for n in range(20_000)]
    row_count_before = count_parquet_rows(checkpoint_dir)
    pairs_df = assign_pairs(create_open_invoices_df(spark, rows)).select(*PAIR_KEY)
    assert_same_rows(pairs_df, zip(range(20_000), range(20_000)))
    assert count_parquet_rows(checkpoint_dir) - row_count_before <= 2 * len(rows)


def test_combination_search_shuffle_scales_linearly_with_invoice_count(spark):
    def count_shuffle_write_records():
        jvm_context = spark.sparkContext._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("combinations"))
        stages = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        return sum(
            jvm_context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
            for n in stages
        )

    rng, shuffle_totals = random.Random(7), []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "combinations")
    for size in (1000, 4000):
        rows = [
            (side, invoice_id, "busy", rng.randrange(1500), rng.randrange(100, 90_000))
            for side in SIDES
            for invoice_id in range(size)
        ]
        assert find_combinations(create_open_invoices_df(spark, rows)).collect()
        shuffle_totals.append(count_shuffle_write_records())
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < shuffle_totals[1] - shuffle_totals[0] < 4.2 * shuffle_totals[0]


def test_settlement_clears_large_and_skewed_accounts(spark):
    rng, ids = random.Random(19), itertools.count()
    portal_taxes = [rng.randrange(100, 5000) for _ in range(300)]
    rows = [
        (labels.PORTAL, next(ids), "one voucher", None, tax) for tax in portal_taxes
    ]
    rows.append((labels.REGISTER, next(ids), "one voucher", 400, sum(portal_taxes) + 7))
    rows += [
        (side, next(ids), "busy", rng.randrange(900), rng.randrange(100, 90_000))
        for side, count in zip(SIDES, (150, 220))
        for _ in range(count)
    ]
    rows += [(labels.REGISTER, next(ids), "one side only", 1, 4) for _ in range(2)]

    settled = settle_invoices(create_open_invoices_df(spark, rows)).collect()
    assert_settlements_balance(settled)
    cleared_totals = defaultdict(int)
    for row in settled:
        cleared_totals[row.ctinno, row.Datasource] += row.open_tax
    assert cleared_totals["one voucher", labels.PORTAL] == sum(portal_taxes)
    assert cleared_totals["one side only", labels.REGISTER] == 0
    smaller_side_total = sum(
        row[4] for row in rows if (row[2], row[0]) == ("busy", labels.REGISTER)
    )
    assert cleared_totals["busy", labels.REGISTER] > 0.99 * smaller_side_total


def test_settlement_uses_only_open_invoices(spark, messy_dir):
    settled = open_items.settle_many_to_many(spark, messy_dir).collect()
    assert_settlements_balance(settled)
    open_invoices = {
        (row["Datasource"], row["invoice_id"], row["open_tax"])
        for row in fetch_sql_rows(messy_dir, "open_invoices")
    }
    settled_invoices = {
        (row.Datasource, row.invoice_id, row.open_tax) for row in settled
    }
    assert settled_invoices and settled_invoices <= open_invoices


def test_deviation_clusters_match_connected_components(spark, messy_dir):
    links_by_node, signed_tax = {}, {}
    for line in fetch_sql_rows(messy_dir, "reconcile_by_company"):
        if line["Final_Remarks"] in labels.UNRECONCILED:
            keys = [("invoiceno",), ("FY", "taxablevalue"), ("FY", "totaltax")]
            keys += [("FY", "invoiceno_New1")] if line["invoiceno_New1"] else []
            node = line["Datasource"], line["row_id"]
            parties = line["gstin"], line["ctinno"]
            links_by_node[node] = [(parties, key, *map(line.get, key)) for key in keys]
            signed_tax[node] = SIGN_BY_SIDE[line["Datasource"]] * line["totaltax"]
    assert_same_rows(
        open_items.deviation_clusters(spark, messy_dir),
        (
            (*node, *min(cluster), len(cluster), sum(map(signed_tax.get, cluster)))
            for cluster in find_connected_components(links_by_node)
            for node in cluster
        ),
    )


def test_identity_groups_link_tax_ids_by_firm_code_or_name(spark, data_dir):
    links_by_tax_id = defaultdict(set)
    gaps = defaultdict(int)
    for line in fetch_sql_rows(data_dir, "pooled_lines"):
        if line["valid_id"]:
            tax_id = line["ctinno"]
            name = "".join(
                c for c in line["customer_name"] or "" if c.isascii() and c.isalnum()
            )
            links_by_tax_id[tax_id] |= {
                ("firm", tax_id[2:12].upper()),
                name.upper(),
            } - {""}
            gaps[tax_id] += SIGN_BY_SIDE[line["Datasource"]] * line["first_tax"]
    assert_same_rows(
        counterparty_identity_groups(spark, data_dir),
        (
            (tax_id, min(group), len(group), gaps[tax_id], sum(map(gaps.get, group)))
            for group in find_connected_components(links_by_tax_id)
            for tax_id in group
        ),
    )
