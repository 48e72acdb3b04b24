"""Jobs that run each corpus operator on a data directory and return compact, auditable results."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from crossfoot.llm import urls, warc
from crossfoot.llm.decontamination import find_contamination
from crossfoot.llm.exact_dedup import find_exact_duplicate_groups
from crossfoot.llm.frames import lookup
from crossfoot.llm.jaccard import JaccardJoinConfig, find_near_duplicate_groups
from crossfoot.llm.language import UNDETERMINED, fit_language_model, identify_languages
from crossfoot.llm.packing import pack_documents
from crossfoot.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from crossfoot.llm.sharding import shard_documents
from crossfoot.llm.tables import held_out, read_corpus_table
from crossfoot.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from crossfoot.sources.filesystem import Location
from crossfoot.sources.scratch import new_scratch_path, materialize

TOKENIZER_NAME = "word_bpe_49k.json"
URL_RULES = (
    (urls.ALLOW, "org/"),
    (urls.BLOCK, "example.org/es/"),
    (urls.BLOCK, "example.org/en/1"),
    (urls.ALLOW, "com/fr/"),
    (urls.BLOCK, "com/de/"),
)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents in the training split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged spans for filtering and review."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_languages(
        docs, fit_language_model(docs.filter(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        col("similarity").alias("score"),
        (col("lang") == UNDETERMINED).alias("rejected"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and an 85% Jaccard threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, JaccardJoinConfig(shingle_words=4, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to mined rules.

    Rules are mined from pages that match a listed rule and pages whose path ends in the ID of a
    labelled document. The latter are block examples if the document is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    with_listed_verdicts = materialize(
        urls.apply_listed_rules(pages, urls.build_listed_rules(spark, URL_RULES))
    )
    is_bad = F.max((col("toxic") == 1) | (col("quality") == 0)).alias("bad")
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    path_doc_id = regexp_extract("path", r"/(\d+)[^/]*/?$", 1).try_cast("long")
    labelled = lookup(
        with_listed_verdicts.withColumn("doc_id", path_doc_id), labels, "doc_id", "left"
    )
    label_verdict = when(col("bad"), urls.BLOCK).when(~col("bad"), urls.ALLOW)
    examples = labelled.select(
        "url", coalesce("listed_verdict", label_verdict).alias("verdict")
    )
    verdicts = urls.apply_mined_rules(
        with_listed_verdicts, urls.mine_url_rules(examples)
    )
    mined_rule = array_join("mined_rule", " ").alias("mined_rule")
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", mined_rule, "confidence"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata.

    If ``archive_dir`` is not set, the archives are deleted when the application exits.
    """
    output_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    if archive_dir is None:
        Location(spark, output_dir).delete_on_exit()
    captures = materialize(
        warc.read_archives(spark, output_dir).drop("payload", "url", "record_id")
    )
    return warc.resolve_revisits(captures).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    scanned = scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return scanned.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(filter_spans(*kinds), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing bytes.

    Adding a shard requires a full rebalance under this strategy, so ``grown_shard`` is null.
    """
    return shard_documents(
        read_corpus_table(spark, data_dir, "documents"), num_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and identify the one to keep."""
    return find_exact_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("text_hash")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece within the packed 4,096-token sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_with_checksums(docs, tokenizer_dir).drop("ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and checksum each piece's IDs. The directory defaults to ``TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    pieces = pack_documents(docs, str(Path(resolved_dir, TOKENIZER_NAME)))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[field] for field in fields))
    )
    return array_join(formatted, ",")
