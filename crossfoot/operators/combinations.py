"""Match an open invoice to two invoices on the other side, e.g. one voucher covering two bills.

The two invoices are the ``parts`` and the invoice they sum to is the ``target``. Candidate pairs
are never materialized as rows. Invoices are deduplicated by amount and day, then bucketed into date
spans, with each part replicated to at most three spans. Within a span, the first part is scanned
in id order and the second is found by binary search over the sorted amounts. The search stops at
the first exact sum, since no later part can produce a better match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    inline,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from crossfoot import labels
from crossfoot.functions.sides import is_register_line
from crossfoot.operators.groups import repartition_by_key
from crossfoot.operators.open_invoices import PARTY_KEY
from crossfoot.operators.tasks import map_batches
from crossfoot.rules import DATE_WINDOW_DAYS, TOLERANCE
from crossfoot.sources.scratch import materialize

_SIDE_KEY = ["Datasource", *PARTY_KEY]
_TARGET_KEY = [*_SIDE_KEY, "day", "open_tax"]
_BEST_MATCH_COLUMNS = ("first_invoice_id", "second_invoice_id", "tax_gap")
_SEARCH_RESULT_TYPES = dict.fromkeys(
    ("day", "open_tax", *_BEST_MATCH_COLUMNS), pa.int64()
)


def find_combinations(
    invoices: DataFrame,
    tolerance: int = TOLERANCE,
    days: int = DATE_WINDOW_DAYS,
    crowd: int = 64,
) -> DataFrame:
    """For each open invoice, find the best pair on the other side whose tax sums to its own.

    Pairs are ranked by absolute tax difference, with ties broken by the lowest ids.

    Args:
        invoices: Output of ``open_invoices``. It is read twice.
        tolerance: Maximum difference between the pair's total tax and the invoice's tax.
        days: Maximum number of days between the invoice and each part.
        crowd: Initial batch size of the candidate search. It does not affect the result.
    """
    day = unix_date("invoice_date").cast("long")
    dated_df = invoices.withColumn("day", day).dropna(subset="day")

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matches = [
            _search_span(targets.values, parts.values, tolerance, days, crowd)
            for targets, parts in zip(batch["targets"], batch["parts"])
        ]
        return batch.append_column(
            "found", pa.array(matches, pa.list_(pa.struct(_SEARCH_RESULT_TYPES)))
        )

    fields = ", ".join(f"{name}: long" for name in _SEARCH_RESULT_TYPES)
    results_df = map_batches(
        _group_by_date_span(dated_df, days),
        search_batch,
        f"found array<struct<{fields}>>",
    )
    best_df = materialize(results_df.select(*_SIDE_KEY, inline("found")))
    return dated_df.join(best_df, _TARGET_KEY).select(
        "Datasource", "invoice_id", "open_tax", *_BEST_MATCH_COLUMNS
    )


def _group_by_date_span(dated_df: DataFrame, days: int) -> DataFrame:
    """Per side and span, collect distinct ``targets`` and the other side's in-range ``parts``."""
    duplicate_rank = row_number().over(
        Window.partitionBy(*_TARGET_KEY).orderBy("invoice_id")
    )
    # Parts with the same tax and day are interchangeable, so only the two lowest ids can be chosen.
    candidates_df = dated_df.select(
        *_TARGET_KEY, "invoice_id", duplicate_rank.alias("copy")
    ).filter("copy <= 2")
    min_span, span, max_span = (
        floor((col("day") + offset) / (days + 1)) for offset in (-days, 0, days)
    )
    other_side = (
        when(is_register_line(), labels.PORTAL)
        .otherwise(labels.REGISTER)
        .alias("Datasource")
    )
    part = struct("invoice_id", "day", "open_tax").alias("part")
    parts_df = candidates_df.select(
        other_side,
        *PARTY_KEY,
        explode(sequence(min_span, max_span)).alias("span"),
        part,
    )
    target = when(col("copy") == 1, struct("day", "open_tax")).alias("target")
    combined_df = parts_df.unionByName(
        candidates_df.select(*_SIDE_KEY, span.alias("span"), target), True
    )
    return (
        repartition_by_key(combined_df, [*_SIDE_KEY, "span"])
        .groupBy(*_SIDE_KEY, "span")
        .agg(
            *(
                sort_array(collect_list(name)).alias(f"{name}s")
                for name in ("target", "part")
            )
        )
        .filter("size(targets) > 0 AND size(parts) > 1")
    )


def _search_span(
    targets: pa.StructArray,
    parts: pa.StructArray,
    tolerance: int,
    days: int,
    crowd: int,
) -> list[tuple[int, ...]]:
    part_ids, part_days, part_taxes = (field.to_numpy() for field in parts.flatten())
    matches, indexed_day = [], None
    for day, tax in zip(*(field.to_pylist() for field in targets.flatten())):
        if day != indexed_day:
            in_window = np.abs(part_days - day) <= days
            index = _CandidateIndex(part_ids[in_window], part_taxes[in_window])
            indexed_day = day
        if best := index.best_pair(tax, tolerance, crowd):
            matches.append((day, tax, *best))
    return matches


class _CandidateIndex:
    """Index of candidate parts with the two lowest ids per tax amount, sorted by tax and id."""

    def __init__(self, sorted_ids: np.ndarray, taxes: np.ndarray) -> None:
        tax_order = np.argsort(taxes, kind="stable")
        rank = np.arange(len(taxes)) - np.searchsorted(
            taxes[tax_order], taxes[tax_order]
        )
        self._ids = sorted_ids[tax_order[rank < 2]]
        self._taxes = taxes[tax_order[rank < 2]]
        self._by_id = np.argsort(self._ids)

    def best_pair(
        self, tax: int, tolerance: int, crowd: int
    ) -> tuple[int, int, int] | None:
        """Return the best pair's ids and tax gap, or ``None`` if no pair is within tolerance."""
        best, start = (tolerance + 1,), 0
        while start < len(self._ids) and best[0] > 0:
            first_idx = self._by_id[start : 2 * start + crowd, None]
            start += len(first_idx)
            remaining_tax = tax - self._taxes[first_idx]
            # Check three entries in each direction: the nearest tax amount has at most two, and
            # the first part itself may take up another.
            second_idx = np.searchsorted(self._taxes, remaining_tax) + np.arange(-3, 3)
            second_idx = second_idx.clip(0, len(self._ids) - 1)
            gaps = remaining_tax - self._taxes[second_idx]
            rows, columns = np.nonzero(
                (second_idx != first_idx) & (np.abs(gaps) <= tolerance)
            )
            ids = np.sort(
                [self._ids[first_idx[rows, 0]], self._ids[second_idx[rows, columns]]],
                axis=0,
            )
            gaps = gaps[rows, columns]
            best = min(
                [best, *zip(np.abs(gaps).tolist(), *ids.tolist(), gaps.tolist())]
            )
        return best[1:] or None
