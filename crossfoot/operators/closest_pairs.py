"""Match open invoices one-to-one, smallest tax gap first, without enumerating all candidate pairs.

Portal invoices are bucketed by tax and day into queues ordered by id. For each gap from 0 to the
tolerance, each unmatched register invoice in turn takes the smallest id at the head of an eligible
queue, unless a similar-number candidate with the same gap has a smaller id. Only similar-number
candidate pairs are materialized as rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lit,
    unix_date,
    when,
    xxhash64,
)

from crossfoot.functions.sides import is_portal_line, is_register_line
from crossfoot.operators.assignment import match_greedily
from crossfoot.operators.groups import Key, find_hot_groups
from crossfoot.operators.open_invoices import PAIR_KEY, PARTY_KEY, pair_by_number
from crossfoot.operators.tasks import apply_to_group_batches
from crossfoot.rules import DATE_WINDOW_DAYS, TOLERANCE
from crossfoot.sources.scratch import materialize

_ASSIGNED_PAIR_COLUMNS = {
    **dict.fromkeys(PAIR_KEY, "long"),
    **dict.fromkeys(PARTY_KEY, "string"),
    "tax_gap": "long",
    "evidence": "string",
}
_ARROW_TYPES = {"long": pa.int64(), "string": pa.string()}


def assign_pairs(invoices_df: DataFrame) -> DataFrame:
    """Greedily match the ``pair_by_number`` and ``pair_by_amount`` candidates by gap, then by ids.

    Skewed parties that do not fit in one task are matched in three passes, each partitioned more
    finely than by party: equal taxes, runs of nearby taxes, then the remaining similar numbers.
    """
    entries_df = materialize(_build_pairing_entries(invoices_df))
    is_hot = find_hot_groups(entries_df, PARTY_KEY)
    if is_hot is None:
        return _assign_within_regions(entries_df, PARTY_KEY)
    gap = coalesce(F.abs("tax_gap"), lit(0))
    hot_df = entries_df.filter(is_hot)
    exact_df = materialize(
        _assign_within_regions(hot_df.filter(gap == 0), [*PARTY_KEY, "tax"])
    )
    hot_df = _filter_unassigned(hot_df, exact_df)
    near_df = materialize(
        _assign_within_regions(
            _add_tax_runs(hot_df.filter(gap <= TOLERANCE)), [*PARTY_KEY, "run"]
        )
    )
    number_pairs_df = _filter_unassigned(hot_df.filter(gap > TOLERANCE), near_df)
    candidates_df = number_pairs_df.select(xxhash64(*PARTY_KEY), gap, *PAIR_KEY).toDF(
        "region", "cost", "left", "right"
    )
    selected_df = number_pairs_df.join(
        materialize(match_greedily(candidates_df).toDF(*PAIR_KEY)),
        list(PAIR_KEY),
        "left_semi",
    )
    by_number_df = selected_df.withColumn("evidence", lit("number")).select(
        *_ASSIGNED_PAIR_COLUMNS
    )
    return (
        _assign_within_regions(entries_df.filter(~is_hot), PARTY_KEY)
        .union(exact_df)
        .union(near_df)
        .union(by_number_df)
    )


def _build_pairing_entries(invoices_df: DataFrame) -> DataFrame:
    """Union dated invoices (one id set) with similar-number pairs (both ids and a tax gap set)."""
    id_cols = (
        when(is_side, col("invoice_id")).alias(name)
        for is_side, name in zip((is_register_line(), is_portal_line()), PAIR_KEY)
    )
    day = unix_date("invoice_date").alias("day")
    invoice_entries_df = invoices_df.select(
        *PARTY_KEY, *id_cols, col("open_tax").alias("tax"), day
    )
    booked_tax_df = invoice_entries_df.select(PAIR_KEY[0], "tax").dropna()
    number_pairs_df = (
        pair_by_number(invoices_df)
        .select(*PARTY_KEY, *PAIR_KEY, "tax_gap")
        .join(booked_tax_df, PAIR_KEY[0])
    )
    return invoice_entries_df.dropna(subset="day").unionByName(
        number_pairs_df, allowMissingColumns=True
    )


def _filter_unassigned(entries_df: DataFrame, assigned_df: DataFrame) -> DataFrame:
    for id_col in PAIR_KEY:
        entries_df = entries_df.join(assigned_df.select(id_col), id_col, "left_anti")
    return materialize(entries_df)


def _add_tax_runs(entries_df: DataFrame) -> DataFrame:
    """Add a ``run`` id that increments when consecutive taxes differ by more than the tolerance."""
    endpoint_taxes = explode(array_compact(array("tax", col("tax") - col("tax_gap"))))
    tax_window = Window.partitionBy(*PARTY_KEY).orderBy("tax")
    taxes_df = entries_df.select(*PARTY_KEY, endpoint_taxes.alias("tax")).distinct()
    flagged_df = taxes_df.withColumn(
        "apart", col("tax") - lag("tax").over(tax_window) > TOLERANCE
    )
    runs_df = flagged_df.select(
        *PARTY_KEY, "tax", count_if("apart").over(tax_window).alias("run")
    )
    return materialize(entries_df.join(materialize(runs_df), [*PARTY_KEY, "tax"]))


def _assign_within_regions(entries_df: DataFrame, region_key: Key) -> DataFrame:
    def match_batch(batch: pa.Table) -> pa.Table:
        rows_by_region = defaultdict(list)
        column_names = [*region_key, *PAIR_KEY, "tax", "day", "tax_gap"]
        for row in zip(*(batch[name].to_pylist() for name in column_names)):
            rows_by_region[row[: len(region_key)]].append(row[len(region_key) :])
        matches = [
            (left, right, *key[: len(PARTY_KEY)], gap, evidence)
            for key, rows in rows_by_region.items()
            for left, right, gap, evidence in _PairingRegion(rows).pairs()
        ]
        fields = {
            name: _ARROW_TYPES[dtype] for name, dtype in _ASSIGNED_PAIR_COLUMNS.items()
        }
        return pa.Table.from_struct_array(pa.array(matches, pa.struct(fields)))

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _ASSIGNED_PAIR_COLUMNS.items()
    )
    return apply_to_group_batches(entries_df, region_key, match_batch, schema)


class _PairingRegion:
    """In-memory matcher for a set of invoices that can be matched independently of all others."""

    def __init__(self, entries: list[tuple]) -> None:
        self._booked = {}
        self._filed = {}
        self._links = {}
        for left, right, tax, day, gap in entries:
            if right is None:
                self._booked[left] = tax, day
            elif left is None:
                self._filed[right] = tax, day
            else:
                self._links[left, right] = gap
        self._queues = defaultdict(dict)
        for right, (tax, day) in sorted(self._filed.items(), reverse=True):
            self._queues[tax].setdefault(day, []).append(right)
        self._taken: set[int] = set()

    def pairs(self) -> Iterator[tuple[int, int, int, str]]:
        """Yield the register id, portal id, tax gap and evidence for each matched pair."""
        candidates = [
            (abs(gap), left, right) for (left, right), gap in self._links.items()
        ]
        candidates += [
            (gap, left, None)
            for left, (tax, _) in self._booked.items()
            for gap in range(TOLERANCE + 1)
            if tax - gap in self._queues or tax + gap in self._queues
        ]
        sort_key, matched_left = itemgetter(0, 1), set()
        for (gap, left), group in groupby(sorted(candidates, key=sort_key), sort_key):
            if left in matched_left:
                continue
            similar_number_ids = {
                right for _, _, right in group if right not in self._taken
            } - {None}
            right = min([*similar_number_ids, *self._heads(left, gap)], default=None)
            if right is not None:
                matched_left.add(left)
                self._taken.add(right)
                yield left, right, *self._describe(left, right)

    def _heads(self, left: int, gap: int) -> Iterator[int]:
        """Yield the smallest unmatched id of each queue at this tax gap within the date window."""
        if gap > TOLERANCE or left not in self._booked:
            return
        tax, day = self._booked[left]
        for queues_by_day in (
            self._queues.get(portal_tax) for portal_tax in {tax - gap, tax + gap}
        ):
            for portal_day in (
                range(day - DATE_WINDOW_DAYS, day + DATE_WINDOW_DAYS + 1)
                if queues_by_day
                else ()
            ):
                queue = queues_by_day.get(portal_day)
                while queue and queue[-1] in self._taken:
                    queue.pop()
                if queue:
                    yield queue[-1]

    def _describe(self, left: int, right: int) -> tuple[int, str]:
        has_similar_number = (left, right) in self._links
        if left in self._booked and right in self._filed:
            (tax, day), (portal_tax, portal_day) = (
                self._booked[left],
                self._filed[right],
            )
            if (
                abs(tax - portal_tax) <= TOLERANCE
                and abs(day - portal_day) <= DATE_WINDOW_DAYS
            ):
                return tax - portal_tax, "both" if has_similar_number else "amount"
        return self._links[left, right], "number"
