"""Exact similarity joins, each implemented as an equi-join on derived keys."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bool_or,
    broadcast,
    call_function,
    col,
    collect_list,
    conv,
    explode,
    expr,
    greatest,
    levenshtein,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from crossfoot.operators.groups import Key, repartition_by_size
from crossfoot.operators.joins import fan_out_join
from crossfoot.sources.scratch import checkpoint, materialize

# Keys with more trigrams than this are treated as long.
_LONG_KEY_THRESHOLD = 64
# The number of 64-bit words in a key's trigram bitmap.
_BITMAP_WORDS = 2

# Strings at edit distance 1 share exactly one of these probe hashes. For a substitution, deleting
# the same position from both makes them equal; for an insertion or deletion, deleting a character
# from the longer string gives the shorter one.
_DELETE_CHAR_SQL = "overlay(text PLACING '' FROM place FOR 1)"
_POSITIONS_SQL = "sequence(1, greatest(length(text), 1))"
_PROBES_SQL = f"""array_distinct(concat(
    transform({_POSITIONS_SQL}, place -> xxhash64(scope, place, {_DELETE_CHAR_SQL})),
    transform({_POSITIONS_SQL}, place -> xxhash64(scope, '{{own}} longer', {_DELETE_CHAR_SQL})),
    array(xxhash64(scope, '{{other}} longer', text))
))"""
_MAX_PROBES_SQL = "coalesce(sum(2L * greatest(length(text), 1) + 1), 0)"


def join_within_one_edit(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, on: Key = ()
) -> DataFrame:
    """Join rows whose strings are equal or differ by one insertion, deletion or substitution.

    Distinct strings are joined only on probe hashes that imply this edit distance, so the cost
    scales with the output size rather than the size of the ``on`` groups. The partition count
    grows with the number of probes to keep task size bounded. Both inputs are read several times
    and must not share any columns other than ``on``. Adds ``edits``, which is 0 or 1.
    """
    all_texts = left.select(col(left_col).alias("text")).union(right.select(right_col))
    max_texts, max_probes = all_texts.selectExpr("count(*)", _MAX_PROBES_SQL).first()
    left = left.withColumn("_left_print", xxhash64(*on, left_col))
    right = right.withColumn("_right_print", xxhash64(*on, right_col))

    def build_probes(
        df: DataFrame, text_col: str, side: str, other_side: str
    ) -> DataFrame:
        scope_hash = xxhash64(lit(0), *on)
        texts = df.select(
            f"_{side}_print", scope_hash.alias("scope"), col(text_col).alias("text")
        )
        texts = repartition_by_size(texts.distinct(), [f"_{side}_print"], max_texts)
        probe = explode(expr(_PROBES_SQL.format(own=side, other=other_side))).alias(
            "probe"
        )
        return repartition_by_size(
            texts.select(f"_{side}_print", probe), ["probe"], max_probes
        )

    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise
    # broadcast the probes.
    candidate_pairs = build_probes(left, left_col, "left", "right").join(
        build_probes(right, right_col, "right", "left").hint("merge"), "probe"
    )
    left_candidates = checkpoint(
        left.join(candidate_pairs.drop("probe").distinct(), "_left_print")
    )
    return (
        fan_out_join(left_candidates, right, ["_right_print", *on])
        .withColumn("edits", levenshtein(left_col, right_col, 1))
        .filter(col("edits") >= 0)
        .drop("_left_print", "_right_print")
    )


def range_join(
    left: DataFrame,
    right: DataFrame,
    on: Key,
    join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = fan_out_join,
    **max_diffs: int,
) -> DataFrame:
    """Join rows whose integer ``left_<name>`` and ``right_<name>`` are within ``max_diffs[name]``.

    Right rows are binned into grid cells, and each left row is exploded to the cells its range
    overlaps, at most two per dimension. Pass distinct points to bound the rows per cell.
    """
    cell_cols = [f"_{name}_cell" for name in max_diffs]
    in_range = lit(True)
    for cell_col, (name, limit) in zip(cell_cols, max_diffs.items(), strict=True):
        left_value = col(f"left_{name}")
        right_value = col(f"right_{name}")
        width = max(2 * limit, 1)
        left_cells = sequence(
            _grid_cell(left_value - limit, width), _grid_cell(left_value + limit, width)
        )
        left = left.withColumn(cell_col, explode(left_cells))
        right = right.withColumn(cell_col, _grid_cell(right_value, width))
        in_range &= F.abs(left_value - right_value) <= limit
    return join_fn(left, right, [*on, *cell_cols]).filter(in_range).drop(*cell_cols)


def find_similar_keys(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of keys whose trigram sets have a Jaccard similarity of at least ``threshold``.

    Uses prefix filtering (Wang, Li and Feng, 2012): with trigrams ordered by ascending frequency,
    similar keys must share two of their first few, so a common suffix never forms a bucket.
    False-positive candidates still grow quadratically with the number of keys, so each pair is
    verified in the task that generates it, and only similar pairs are shuffled downstream.

    Args:
        left: A DataFrame with a ``key`` column of ASCII upper-case letters and digits. Keys too
            short to contain a trigram never match.
        right: A DataFrame with the same requirements as ``left``.
        threshold: The minimum similarity, greater than 0.

    Returns:
        A DataFrame with ``left_key``, ``right_key`` and ``similarity``.
    """
    tagged_keys = left.selectExpr("key", "true AS is_left").union(
        right.selectExpr("key", "false")
    )
    keys = tagged_keys.groupBy("key").agg(
        bool_or("is_left").alias("on_left"), bool_or(~col("is_left")).alias("on_right")
    )
    bitmap_cols = {f"bits{word}": _bitmap_word(word) for word in range(_BITMAP_WORDS)}
    tokenized = materialize(
        _with_trigrams_by_rarity(materialize(keys)).withColumns(bitmap_cols)
    )
    numerator, denominator = threshold.as_integer_ratio()

    def build_signatures(side: str) -> DataFrame:
        return tokenized.filter(f"on_{side}").select(
            *(col(name).alias(f"{side}_{name}") for name in ("key", *bitmap_cols)),
            size("pieces").alias(f"{side}_size"),
            explode(_prefix_signatures(threshold)).alias("signature"),
        )

    total_size = col("left_size") + col("right_size")

    def meets_threshold(diff_size: Column) -> Column:
        return diff_size * (numerator + denominator) <= total_size * (
            denominator - numerator
        )

    hamming_distance = sum(
        expr(f"bit_count(left_{word} ^ right_{word})") for word in bitmap_cols
    )
    min_diff_size = greatest(hamming_distance, expr("abs(left_size - right_size)"))
    overlap = size(array_intersect(_trigrams("left_key"), _trigrams("right_key")))
    return (
        fan_out_join(build_signatures("left"), build_signatures("right"), ["signature"])
        .filter(
            meets_threshold(min_diff_size) & meets_threshold(total_size - 2 * overlap)
        )
        .select("left_key", "right_key", "left_size", "right_size")
        .distinct()
        .select(
            "left_key",
            "right_key",
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )


def _grid_cell(value: Column, width: int) -> Column:
    return call_function("div", value, lit(width))


def _trigrams(key_col: str) -> Column:
    return array_distinct(regexp_extract_all(key_col, lit("(?=(...))")))


def _with_trigrams_by_rarity(keys: DataFrame) -> DataFrame:
    """Add ``pieces``: each key's distinct trigrams as integers, ordered by ascending frequency."""
    exploded = keys.withColumn("piece", explode(_trigrams("key")))
    trigrams = exploded.withColumn("piece", conv("piece", 36, 10).cast("int"))
    # There are at most 36 ** 3 alphanumeric trigrams, which bounds the broadcast size.
    with_counts = trigrams.join(broadcast(trigrams.groupBy("piece").count()), "piece")
    sorted_trigrams = sort_array(collect_list(struct("count", "piece")))["piece"]
    return with_counts.groupBy(*keys.columns).agg(sorted_trigrams.alias("pieces"))


def _bitmap_word(word_index: int) -> Column:
    """Return one word of a key's XOR bitmap, in which each trigram in ``pieces`` flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the trigram sets'
    symmetric difference, so it prunes most dissimilar pairs cheaply with no false negatives.
    """
    positions_sql = (
        f"transform(pieces, piece -> pmod(hash(piece), {64 * _BITMAP_WORDS}))"
    )
    mask_sql = f"IF(place div 64 = {word_index}, shiftleft(1L, place % 64), 0L)"
    return expr(f"aggregate({positions_sql}, 0L, (bits, place) -> bits ^ {mask_sql})")


def _prefix_signatures(threshold: Fraction) -> Column:
    """Hash a key's rarest trigrams into signatures, at least one of which any similar key shares.

    Trigram pairs produce far smaller buckets than single trigrams. Single trigrams are used when
    an overlap of one can meet the threshold, and for long keys, which are rare and would generate
    too many pairs.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_misses_sql = f"size(pieces) * {denominator - numerator} div {denominator}"
    singles_sql = (
        f"transform(slice(pieces, 1, {max_misses_sql} + 1), piece -> xxhash64(piece))"
    )
    prefix_tail_sql = f"slice(pieces, index + 2, {max_misses_sql} + 1 - index)"
    pairs_sql = f"""flatten(transform(
        slice(pieces, 1, {max_misses_sql} + 1),
        (piece, index) -> transform({prefix_tail_sql}, other -> xxhash64(piece, other))
    ))"""
    min_overlap_sql = f"size(pieces) * {numerator} / {denominator}"
    return expr(f"""concat(
        IF({min_overlap_sql} <= {_LONG_KEY_THRESHOLD}, {pairs_sql}, array()),
        IF({min_overlap_sql} <= 1 OR size(pieces) > {_LONG_KEY_THRESHOLD}, {singles_sql}, array())
    )""")
