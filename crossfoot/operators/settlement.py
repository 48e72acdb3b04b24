"""Settle open tax by grouping any number of invoices from both sides into balanced sets.

Invoices with equal tax are interchangeable, so they are first counted by amount, and the search
for each pair of parties runs on distinct amounts rather than individual invoices. The search
allocates a count of each amount to each set, and a join assigns invoices by their row number
within that amount. Parties whose subset sums do not fit in one task are retried sequentially,
with the sums distributed across the cluster.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, map_from_entries, struct

from crossfoot.functions.sides import signed_by_side
from crossfoot.operators import subset_sums
from crossfoot.operators.groups import (
    RowNumberSpec,
    annotate,
    with_sql_columns,
    repartition_by_key,
)
from crossfoot.operators.open_invoices import PARTY_KEY
from crossfoot.operators.spread_sums import SpreadSums
from crossfoot.operators.tasks import map_batches, register_pickle_by_value
from crossfoot.rules import TOLERANCE
from crossfoot.sources.scratch import materialize, scratch_scope

_OUTPUT_COLUMNS = [
    "Datasource",
    "invoice_id",
    *PARTY_KEY,
    "invoiceno",
    "invoice_date",
    "open_tax",
]
_AMOUNT_KEY = [*PARTY_KEY, "amount"]
# An amount's row numbers in [first, end) are split into chunks of ``copies``, one chunk for each
# set of the pattern.
_ALLOCATION_TYPES = dict.fromkeys(
    ("pattern", "amount", "first", "end", "copies"), pa.int64()
)


def settle_invoices(invoices: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Return the open invoices that can be settled, each assigned to exactly one balanced set.

    Each set contains invoices from both sides. Its ``settlement_id`` is its lowest register invoice
    ID, ``set_invoices`` is its invoice count and ``set_gap`` is its register tax minus portal tax.
    Large sets can balance by chance and should be reviewed. The search never skips a sum, so
    ``exhaustive`` is true in every row.
    """
    signed = materialize(
        invoices.select(*_OUTPUT_COLUMNS, signed_by_side("open_tax").alias("amount"))
    )
    amount_counts = map_from_entries(collect_list(struct("amount", "count"))).alias(
        "stock"
    )
    has_both_sides = ((F.min("amount") < 0) & (F.max("amount") > 0)).alias("two_sided")
    counted = repartition_by_key(signed.groupBy(*_AMOUNT_KEY).count(), PARTY_KEY)
    parties = (
        counted.groupBy(*PARTY_KEY)
        .agg(amount_counts, has_both_sides)
        .filter("two_sided")
    )
    allocations = materialize(_search_balanced_sets(parties, tolerance))

    ranked = annotate(
        signed, _AMOUNT_KEY, RowNumberSpec("place", ["invoice_date", "invoice_id"])
    )
    allocated = ranked.join(allocations, _AMOUNT_KEY).filter(
        "first <= place AND place < end"
    )
    set_members = materialize(
        with_sql_columns(allocated, repeat="(place - first) div copies")
    )
    return annotate(
        set_members,
        [*PARTY_KEY, "pattern", "repeat"],
        settlement_id="min(IF(amount > 0, invoice_id, NULL))",
        set_invoices="count(1)",
        set_gap="sum(amount)",
    ).select(*_OUTPUT_COLUMNS, "settlement_id", "set_invoices", "set_gap", "exhaustive")


def _search_balanced_sets(parties: DataFrame, tolerance: int) -> DataFrame:
    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        amount_counts = map(dict, batch["stock"].to_pylist())
        party_sets, exhaustive = zip(
            *(subset_sums.balanced_sets(counts, tolerance) for counts in amount_counts)
        )
        allocations = pa.array(
            [list(_iter_allocations(sets)) for sets in party_sets],
            pa.list_(pa.struct(_ALLOCATION_TYPES)),
        )
        with_allocations = batch.append_column("shares", allocations)
        return with_allocations.append_column("exhaustive", pa.array(exhaustive))

    register_pickle_by_value(subset_sums.balanced_sets)
    allocation_ddl = ", ".join(f"{name}: long" for name in _ALLOCATION_TYPES)
    results = map_batches(
        parties,
        search_batch,
        f"shares array<struct<{allocation_ddl}>>, exhaustive boolean",
    )
    results = materialize(results)
    completed = results.filter("exhaustive").select(
        *PARTY_KEY, "exhaustive", inline("shares")
    )
    oversized = results.filter("NOT exhaustive").select(*PARTY_KEY, "stock")
    if oversized.isEmpty():
        return completed
    fallback_rows = list(_search_distributed(oversized, tolerance))
    return completed.unionByName(
        parties.sparkSession.createDataFrame(fallback_rows, completed.schema)
    )


def _search_distributed(parties: DataFrame, tolerance: int) -> Iterator[tuple]:
    for *party_key, amount_counts in parties.toLocalIterator():
        with scratch_scope():
            sets = subset_sums.search(
                amount_counts, tolerance, partial(SpreadSums, parties.sparkSession)
            )
        yield from (
            (*party_key, True, *allocation) for allocation in _iter_allocations(sets)
        )


def _iter_allocations(sets: list[subset_sums.BalancedSet]) -> Iterator[tuple[int, ...]]:
    allocated = Counter()
    for pattern_id, balanced_set in enumerate(sets):
        for amount, count in balanced_set.copies.items():
            start = allocated[amount] + 1
            allocated[amount] += count * balanced_set.times
            yield pattern_id, amount, start, allocated[amount] + 1, count
