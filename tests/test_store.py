"""Tests for atomic store commits, upserts, compaction and scratch table cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from crossfoot import cli
from crossfoot.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from crossfoot.sources.store import Store
from tests.support import assert_same_rows, create_df, count_parquet_rows


def test_failed_transaction_rolls_back_all_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish("first", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace("first", spark.range(5))
        txn.append("second", spark.range(5))
        assert txn.read("first").count() == 5
        raise ZeroDivisionError
    for reader in (store, Store(spark, str(tmp_path))):
        assert reader.read("first").count() == 2
        with pytest.raises(LookupError, match="second"):
            reader.read("second")


def test_reader_keeps_snapshot_and_stale_writer_fails(spark, tmp_path):
    snapshot_df = Store(spark, str(tmp_path)).publish("numbers", spark.range(2))
    stale_writer = Store(spark, str(tmp_path))
    first_writer = Store(spark, str(tmp_path))
    first_writer.publish("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        stale_writer.publish("numbers", spark.range(4))
    assert snapshot_df.count() == 2
    assert Store(spark, str(tmp_path)).read("numbers").count() == 3


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "id long, text string"
    store = Store(spark, str(tmp_path / "100% of é"))
    with store.change() as txn:
        initial_df = create_df(spark, schema, [(1, "a"), (2, "b"), (12, "c"), (3, "d")])
        txn.replace("notes", initial_df, partition="id % 10")
    unaffected_folders = store.folders("notes", ["1"])
    with store.change() as txn:
        keys_df = create_df(spark, "id long", [(2,), (3,), (4,)])
        txn.upsert("notes", keys_df, create_df(spark, schema, [(2, "B"), (4, "e")]))
    store.compact("notes")
    assert_same_rows(store.read("notes"), [(1, "a"), (2, "B"), (12, "c"), (4, "e")])
    assert store.folders("notes", ["1"]) == unaffected_folders
    lookup_df = store.lookup("notes", create_df(spark, "id long", [(12,), (99,)]))
    assert_same_rows(lookup_df, [(12, "c")])
    assert len(lookup_df.inputFiles()) == 1


@pytest.mark.parametrize("size", [20_000, 200_000])
def test_sparse_upsert_write_volume_is_independent_of_table_size(spark, tmp_path, size):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.replace(
            "big", spark.range(size).selectExpr("id", "id AS n"), txn.buckets("id")
        )
    updates_df = spark.range(0, size, size // 100).selectExpr("id", "-1L AS n")
    with store.change() as txn:
        txn.upsert("big", updates_df.select("id"), updates_df.filter("id > 0"))
    assert count_parquet_rows(tmp_path) == size + 100 + 99
    assert_same_rows(
        store.read("big").selectExpr("count(*)", "count_if(n < 0)"), [(size - 1, 99)]
    )


def test_latest_patch_wins_and_compaction_merges_all_patches(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.replace(
            "big", spark.range(20_000).selectExpr("id", "id AS n"), txn.buckets("id")
        )
    for keys, rows in [
        ([0, 1, -1], [(0, 7), (0, 8), (-1, 9)]),
        ([0, 1, 2], [(1, 5), (1, 6)]),
    ]:
        with store.change() as txn:
            keys_df = create_df(spark, "id long", zip(keys))
            txn.upsert("big", keys_df, create_df(spark, "id long, n long", rows))
    expected = [(-1, 9), (1, 5), (1, 6), (3, 3)]
    assert len(store.patches("big")) == 2 and not store.superseded_folders()
    assert_same_rows(store.lookup("big", spark.range(-1, 4)), expected)
    store.compact("big")
    assert not store.patches("big")
    assert_same_rows(
        spark.read.parquet(*store.folders("big")).filter("id < 4"), expected
    )


def test_only_compaction_rewrites_existing_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        for step in range(19):
            txn.upsert(
                "few", spark.range(1), spark.range(1).selectExpr("id", f"{step}L AS n")
            )
        txn.append("few", spark.range(2).selectExpr("id", "-1L AS n"))
    assert len(store.patches("few")) == 19 and not store.superseded_folders()
    assert count_parquet_rows(tmp_path) == 1 + 18 * 2 + 2
    expected = [(0, 18), (0, -1), (1, -1)]
    assert_same_rows(store.read("few"), expected)
    store.compact("few")
    assert_same_rows(spark.read.parquet(*store.folders("few")), expected)


def test_small_patches_do_not_rewrite_base_table_or_large_patch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.replace(
            "big", spark.range(90_000).selectExpr("id", "id AS n"), txn.buckets("id")
        )
        txn.upsert(
            "big", spark.range(5000), spark.range(5000).selectExpr("id", "-id AS n")
        )
    base_folders, (large_patch,) = store.folders("big"), store.patches("big")
    expected = {key: -key for key in range(9)}
    for step in range(6):
        # Each step deletes one key and upserts another, which may have been upserted or deleted before.
        deleted_key = step
        upserted_key = (2 * step + 1) % 6
        with store.change() as txn:
            keys_df = create_df(spark, "id long", [(deleted_key,), (upserted_key,)])
            txn.upsert(
                "big",
                keys_df,
                create_df(spark, "id long, n long", [(upserted_key, 100 + step)]),
            )
        expected.pop(deleted_key)
        expected[upserted_key] = 100 + step
        assert len(store.patches("big")) == step + 2
        assert_same_rows(store.lookup("big", spark.range(9)), expected.items())
    assert (store.folders("big"), store.patches("big")[0]) == (
        base_folders,
        large_patch,
    )


def test_publish_supports_special_characters_in_column_names(spark, tmp_path):
    published_df = Store(spark, str(tmp_path)).publish(
        "odd", spark.range(2).toDF("meta.`id`")
    )
    assert published_df.columns == ["meta.`id`"]
    assert_same_rows(published_df, [(0,), (1,)])


def test_bucket_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("crossfoot.sources.store._BYTES_PER_BUCKET", 10_000)
    store = Store(spark, str(tmp_path))
    for df in (spark.range(10), spark.range(30_000)):
        with store.change() as txn:
            txn.upsert("ids", df, df)
    store.compact("ids")
    assert len(store.parts("ids")) > 6
    assert store.read("ids").count() == 30_000
    assert_same_rows(store.lookup("ids", spark.range(5, 7)), [(5,), (6,)])


def test_compaction_preserves_rows_and_supersedes_appended_folders(
    spark, tmp_path, capsys
):
    with Store(spark, str(tmp_path)).change() as txn:
        appended_folders = [
            txn.append("log", spark.range(end), partition="id % 3") for end in (2, 2, 3)
        ]
    (tmp_path / "notes" / "of a user").mkdir(parents=True)
    for command in ("compact", "superseded"):
        cli.main([command, "--output", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == sorted(appended_folders[:2])
    store = Store(spark, str(tmp_path))
    assert len(store.folders("log")) == 3
    assert_same_rows(store.read("log"), zip([0, 1, 0, 1, 0, 1, 2]))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get(CHECKPOINT_SETTING)
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
