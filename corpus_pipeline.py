"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
filter their input and preserve its schema. Null text is treated as empty, ids may be duplicated or
null, and empty input produces empty output.

Run it with ``python corpus_pipeline.py --data <folder> --output <folder>``. If interrupted, the
same command resumes from the stage that was in progress.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from crossfoot.llm.decontamination import drop_contaminated
from crossfoot.llm.exact_dedup import drop_exact_duplicates
from crossfoot.llm.jaccard import drop_near_duplicates
from crossfoot.llm.queries import pack_with_checksums, toxicity_model
from crossfoot.llm.tables import read_corpus_table
from crossfoot.llm.toxicity import drop_toxic
from crossfoot.session import build_session
from crossfoot.sources.filesystem import Location
from crossfoot.sources.scratch import scratch_scope
from crossfoot.sources.store import Store

_DATA_SOURCE = "data_folder"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``sf_dir`` labels. Keeps empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster (5-word shingle Jaccard >= 80%). Keeps empty texts."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that share a word 10-gram with a benchmark item or contain a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 4,096-token sequences. Empty text is one token."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's result is written as Parquet, committed as a table of the ``Store`` in
    ``output_dir`` and read back. A rerun resumes after the last committed stage, so changed input
    requires a new output directory. Without an ``output_dir``, results are kept in the shared
    directory for the lifetime of the application.
    """
    store = Store(spark, output_dir)
    source_path = str(Location(spark, sf_dir))
    if store.notes.get(_DATA_SOURCE, source_path) != source_path:
        raise ValueError(
            f"{store.path} holds a corpus made from {store.notes[_DATA_SOURCE]}"
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.has(name):
            with scratch_scope(), store.change() as txn:
                txn.replace(name, stage(spark, docs, sf_dir))
                txn.notes[_DATA_SOURCE] = source_path
        if output_dir is None:
            Location(spark, store.path).delete_on_exit()
        docs = store.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="gets one table for each stage")
    arguments = parser.parse_args()
    spark = build_session("corpus pipeline")
    run(spark, arguments.data, arguments.output)
    store = Store(spark, arguments.output)
    for name, _ in STAGES:
        print(f"{name}: {store.read(name).count():,} rows in", *store.folders(name))


if __name__ == "__main__":
    main()
