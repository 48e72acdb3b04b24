"""Tests that row numbers and totals are the same whether or not a group is split across tasks."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from crossfoot.operators.groups import (
    TASK_ROWS_SETTING,
    HotGroups,
    RowNumberSpec,
    annotate,
    find_hot_groups,
    number_by_row_id,
    number_rows,
    apply_within_groups,
)
from crossfoot.operators.joins import fan_out_join
from crossfoot.operators.tasks import apply_to_parts
from tests.support import assert_same_rows, create_df, settings

SCHEMA = "party string, row_id long, amount long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    parties = ["hot"] * 100 + [None] * 60 + [f"cold {n % 20}" for n in range(60)]
    row_ids = rng.sample(range(-(2**61), 2**61), len(parties))
    return [
        (party, row_id, rng.randrange(100)) for party, row_id in zip(parties, row_ids)
    ]


@pytest.fixture
def many_ranges(spark, tiny_tasks):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def compute_expected_rows(rows):
    rows_by_party = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        rows_by_party[row[0]].append(row)
    for group in rows_by_party.values():
        total = sum(amount for *_, amount in group)
        yield from (
            (*row, row_number, total) for row_number, row in enumerate(group, start=1)
        )


def test_small_tables_have_no_hot_groups(spark, rows):
    df = create_df(spark, SCHEMA, rows)
    assert find_hot_groups(df, ["party"]) is None
    annotated_df = annotate(df, ["party"], RowNumberSpec("n"), total="sum(amount)")
    assert_same_rows(annotated_df, compute_expected_rows(rows))


@pytest.mark.usefixtures("many_ranges")
def test_hot_groups_are_split_across_partitions_and_numbered_in_order(spark, rows):
    df = create_df(spark, SCHEMA, rows)
    hot_keys_df = df.filter(find_hot_groups(df, ["party"])).select("party").distinct()
    assert_same_rows(hot_keys_df, [("hot",), (None,)])

    annotated_df = annotate(df, ["party"], RowNumberSpec("n"), total="sum(amount)")
    assert_same_rows(annotated_df, compute_expected_rows(rows))
    partitions_df = (
        annotated_df.select("party", spark_partition_id())
        .filter("party = 'hot'")
        .distinct()
    )
    assert partitions_df.count() > 4


def test_task_size_is_independent_of_shuffle_partitions(spark):
    df = spark.range(2000).selectExpr(
        "IF(id < 200, 0, id div 2) AS party", "id AS row_id"
    )
    small_task_conf = {TASK_ROWS_SETTING: 100, "spark.crossfoot.sortRows": 50}
    with settings(spark, small_task_conf | {"spark.sql.shuffle.partitions": 2}):
        is_hot = find_hot_groups(df, ["party"])
        non_hot_df = annotate(df, ["party"], RowNumberSpec("n")).filter("party != 0")
        partition_sizes = Counter(non_hot_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) <= 100
    assert df.filter(is_hot).count() == 200


@pytest.mark.parametrize("key", ["party", "company"])
def test_large_groups_do_not_skew_partitions(spark, key):
    columns = ("id div 2700 AS company", "id div 90 AS party", "id AS row_id")
    df = spark.range(5400).selectExpr(*columns)
    non_hot_partition_sizes = []

    def add_row_numbers(subset_df, party_groups):
        if not isinstance(party_groups, HotGroups):
            non_hot_partition_sizes.extend(
                Counter(subset_df.select(spark_partition_id()).collect()).values()
            )
        return party_groups.annotate(subset_df, RowNumberSpec("n"), lines="count(1)")

    def number_by_party(subset_df, groups):
        return (
            add_row_numbers(subset_df, groups)
            if key == "party"
            else groups.subdivide(subset_df, ["party"], add_row_numbers)
        )

    with settings(spark, {TASK_ROWS_SETTING: 100, "spark.crossfoot.sortRows": 90}):
        numbered_df = apply_within_groups(df, [key], number_by_party)
    assert_same_rows(
        numbered_df, ((n // 2700, n // 90, n, n % 90 + 1, 90) for n in range(5400))
    )
    assert max(non_hot_partition_sizes) <= 100
    assert sum(non_hot_partition_sizes) > 2700


@pytest.mark.usefixtures("many_ranges")
def test_global_row_numbers_are_consecutive(spark, rows):
    numbered_df = number_rows(
        create_df(spark, SCHEMA, rows), RowNumberSpec("n", ["-amount", "row_id"])
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert_same_rows(
        numbered_df,
        ((*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)),
    )


@pytest.mark.parametrize("count", [0, 1, 225])
def test_number_by_row_id_orders_rows_using_source_ranges(spark, rows, count):
    edge_case_rows = [
        ("odd", row_id, 0) for row_id in (None, 2**63 - 1, 2**63 - 2, -(2**63), 0)
    ]
    input_rows = [*edge_case_rows, *rows][:count]
    df = create_df(spark, SCHEMA, input_rows)
    numbered_df = number_by_row_id(df.repartition(5), df, "n", last=col("amount") > 70)
    sorted_rows = sorted(
        input_rows, key=lambda row: (row[2] > 70, row[1] is not None, row[1])
    )
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]


def test_number_by_row_id_shuffles_once_into_balanced_partitions(spark, rows, capsys):
    df = create_df(spark, SCHEMA, rows)
    numbered_df = number_by_row_id(df, df, "n", last=col("amount") >= 50)
    numbered_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert (
        max(Counter(numbered_df.select(spark_partition_id()).collect()).values())
        < len(rows) / 3
    )


def test_skewed_join_key_is_split_across_partitions(spark, rows):
    left_df = create_df(spark, SCHEMA, rows)
    right_df = create_df(spark, "party string, other long", rows)
    with settings(spark, {TASK_ROWS_SETTING: 100}):
        joined_df = fan_out_join(left_df.drop("amount"), right_df, ["party"])
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    pairs = itertools.product(rows, rows)
    expected = (
        (left[0], left[1], right[1])
        for left, right in pairs
        if left[0] and left[0] == right[0]
    )
    assert_same_rows((row[:3] for row in actual), expected)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_parts_in_same_task_are_processed_separately(spark, monkeypatch):
    monkeypatch.setattr("crossfoot.operators.tasks._MAX_TASKS", 3)

    def count_rows(part):
        return pa.table({"size": [len(part)]})

    sizes_df = apply_to_parts(
        spark.range(120), col("id") % 12, 12, count_rows, "size long"
    )
    task_counts_df = (
        sizes_df.withColumn("task", spark_partition_id())
        .groupBy("task", "size")
        .count()
    )
    assert_same_rows(task_counts_df, [(task, 10, 4) for task in range(3)])
