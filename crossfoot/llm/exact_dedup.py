"""Exact deduplication by recipes of content-defined chunks, in built-in functions alone.

A text is cut where its own content says so, and described by the list of its chunks' identifiers.
Only chunks are ever shuffled, once, and after each task has dropped its repeats; that verifies
byte for byte that an identifier stands for one chunk. Documents are then compared by their recipes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    map_from_entries,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from crossfoot.llm.frames import (
    select_unique_documents,
    lookup,
    add_row_ids,
    dedup_sort_key,
    select_texts,
)

# Runs of ASCII white space other than a single space, which needs no replacing.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
# A chunk can end with any sentence, and within a very long one.
_SEGMENT_PATTERN = r"(?s)[^.。]{0,511}."


def normalize_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII white space by one space. Nothing is trimmed."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def chunk_documents(docs: DataFrame, segments_per_chunk: int = 16) -> DataFrame:
    """``doc_id``, ``text_hash``, and the normalised text's ``text_sha256`` and ``chunks``.

    A chunk ends after a sentence whose hash is a multiple of ``segments_per_chunk``, so an edit
    changes only the chunks around it. An empty text has none.
    """
    segmented = (
        select_texts(docs)
        .withColumn("text", normalize_whitespace("text"))
        .select(
            "doc_id",
            "text_hash",
            sha2("text", 256).alias("text_sha256"),
            regexp_extract_all("text", lit(_SEGMENT_PATTERN), 0).alias("segments"),
        )
    )

    def end_after(segment: Column, at: Column) -> Column:
        is_last = at == size("segments") - 1
        return when(is_last | (xxhash64(segment) % segments_per_chunk == 0), at + 1)

    def chunk_up_to(end: Column, number: Column) -> Column:
        start = coalesce(get("ends", number - 1), lit(0))
        return array_join(F.slice("segments", start + 1, end - start), "")

    cut = segmented.withColumn("ends", array_compact(transform("segments", end_after)))
    return cut.withColumn("chunks", transform("ends", chunk_up_to)).drop(
        "segments", "ends"
    )


def build_chunk_recipes(chunked: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Replace ``chunks`` by a ``recipe`` of identifiers that are equal just for equal chunks.

    An identifier is the chunk's fingerprint and its rank among the different chunks that have this
    fingerprint, or 0 if it has no rival.
    """

    def fingerprint(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - fingerprint_bits)

    def identifier(of_chunk: Column, at: Column) -> Column:
        rank = coalesce(try_element_at("ranks", at), lit(0))
        return struct(of_chunk.alias("fingerprint"), rank.alias("rank"))

    # A plain explode would make the optimiser cut every text twice, to skip the empty ones early.
    placed = chunked.select(
        "text_sha256", posexplode_outer("chunks").alias("at", "chunk")
    )
    chunks = placed.withColumn("fingerprint", fingerprint(col("chunk")))
    distinct = chunks.groupBy("fingerprint").agg(collect_set("chunk").alias("rivals"))
    contested = lookup(chunks, distinct.filter(size("rivals") > 1), "fingerprint")
    rank_of_chunk = array_position(sort_array("rivals"), col("chunk"))
    ranked = when(col("chunk").isNotNull(), struct("at", rank_of_chunk))
    ranks = contested.groupBy("text_sha256").agg(
        map_from_entries(collect_set(ranked)).alias("ranks")
    )
    fingerprinted = chunked.withColumn("chunks", transform("chunks", fingerprint))
    verified = lookup(fingerprinted, ranks, "text_sha256", "left")
    return verified.withColumn("recipe", transform("chunks", identifier)).drop(
        "chunks", "ranks"
    )


def find_exact_duplicate_groups(
    docs: DataFrame, fingerprint_bits: int = 64
) -> DataFrame:
    """Group the texts that are equal once their white space is normalised; null is empty.

    Exactly one row of a group is kept, even if rows repeat: one with the smallest id, and one with
    a null id only if the group has no other.

    Returns:
        ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    recipes = add_row_ids(build_chunk_recipes(chunk_documents(docs), fingerprint_bits))
    own = struct(dedup_sort_key().alias("document"), "row")
    groups = recipes.groupBy("recipe").agg(
        F.min(own).alias("first"), count("*").alias("n")
    )
    first = coalesce("first", own)
    return lookup(recipes, groups.filter("n > 1"), "recipe", "left").select(
        "doc_id",
        "text_hash",
        first["document"]["doc_id"].alias("keep_id"),
        coalesce("n", lit(1)).alias("group_size"),
        (first["row"] == col("row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The kept row of each group, with all its columns."""
    return select_unique_documents(
        docs, find_exact_duplicate_groups(docs).filter("kept")
    )
