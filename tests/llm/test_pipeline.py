"""Tests that each corpus pipeline stage removes only the rows it targets."""

import random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from crossfoot.llm.frames import deal_into_parts
from crossfoot.sources.store import Store
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    with_extra_columns,
    random_words,
)
from tests.support import assert_same_rows, create_df


def write_input_tables(spark, directory, docs, labels, benchmark_items):
    tables = {
        "documents": make_documents_df(spark, docs),
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": create_df(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    clean = [(doc_id, random_text(rng, 150)) for doc_id in range(150)]
    clean += [
        (None, random_text(rng, 50)),
        (7, random_text(rng, 50)),
        (200, None),
        (201, " "),
    ]
    clean += [(202, random_text(rng, 30_000))]
    # Synthetic placeholders for insults.
    toxic_words = ["zorblax", "wuxwit", "jaxxer"]
    toxic = [
        (300 + n, " ".join(rng.sample(random_words(rng, 90) + toxic_words, 93)))
        for n in range(40)
    ]
    duplicates = [
        clean[0],
        (400, clean[1][1].replace(" ", "\t")),
        (401, ""),
        (None, None),
    ]
    near_duplicates = [(500, clean[2][1] + " and so on"), (501, clean[3][1].upper())]
    benchmark_text = random_text(rng, 30)
    contaminated = [(600, f"{random_text(rng, 200)} {benchmark_text}")]
    labels = [
        (doc_id, None, int(doc_id >= 300)) for doc_id, _ in clean[:150] + toxic[:30]
    ]
    remaining = toxic + duplicates + near_duplicates + contaminated + clean
    data_dir = write_input_tables(
        spark, tmp_path, remaining, labels, [(1, benchmark_text), (2, None)]
    )

    pieces_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    store = Store(spark, str(tmp_path / "out"))
    for (name, _), removed in zip(
        corpus_pipeline.STAGES, [toxic, duplicates, near_duplicates, contaminated]
    ):
        remaining = remaining[len(removed) :]
        assert_same_rows(store.read(name), with_extra_columns(remaining))
    assert_same_rows(
        pieces_df.filter("start = 0").select("doc_id"), [row[:1] for row in clean]
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_input_tables(
        spark, tmp_path, [(doc_id, "text") for doc_id in range(5)], [], []
    )
    output_dir = str(tmp_path / "out")
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    stages = [
        make_filter_stage("first", "doc_id > 0"),
        make_filter_stage("second", "1 / (doc_id - 3) < 9"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    stages[1] = make_filter_stage("second", "doc_id < 4")
    result_df = corpus_pipeline.run(spark, f"{data_dir}/", output_dir)
    assert_same_rows(result_df.select("doc_id"), [(1,), (2,), (3,)])
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(ValueError, match="holds a corpus made from"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), output_dir)


def test_only_skewed_keys_are_split_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 10) AS key"
    )
    partitioned_df, num_partitions = deal_into_parts(
        skewed_df, col("key"), lit(1), col("id"), capacity=1000
    )
    assert num_partitions == max(30, spark.sparkContext.defaultParallelism)
    assert (
        max(size for _, size in partitioned_df.groupBy("part").count().collect()) < 2500
    )
    split_keys_df = (
        partitioned_df.select("key", "part")
        .distinct()
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    assert [row.key for row in split_keys_df.collect()] == [-1]
