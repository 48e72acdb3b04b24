"""Test that stateful jobs give the same result regardless of batching, replays or interruptions."""

import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crossfoot.jobs import JOBS
from crossfoot.sources.filesystem import Location
from crossfoot.sources.scratch import CHECKPOINT_SETTING
from crossfoot.sources.store import Store
from crossfoot.streaming import ledgers
from crossfoot.streaming.runner import TriggerConfig
from tests.made_up import make_ledger_line
from tests.support import append_input_files, assert_matches_sql, assert_same_rows

LEDGER_TABLES = ("purchase_register", "portal_statement")


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def run_until_crash(run_job, after_commit):
    """Run a job and crash it immediately before or after its next commit takes effect."""
    create_text = Location.create_text

    def crash_on_commit(location, text):
        if after_commit:
            create_text(location, text)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_text", crash_on_commit)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            run_job()


def test_stream_processes_one_file_per_micro_batch(spark, messy, tmp_path):
    append_input_files(tmp_path, portal_statement=[])
    for start in range(3):
        data_dir = append_input_files(
            tmp_path, purchase_register=messy["purchase_register"][start::3]
        )
    output_dir = str(tmp_path / "out")
    alerts_df = ledgers.stream_duplicate_alerts(
        spark, data_dir, output_dir, TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(alerts_df, data_dir, "stream_duplicate_alerts")
    assert Store(spark, output_dir).version == 3


def test_stream_starts_with_empty_source_directory(spark, messy, tmp_path):
    (tmp_path / "greeting_posts.parquet").mkdir()
    run_job = partial(
        JOBS["stream_daily_greetings"], spark, str(tmp_path), str(tmp_path / "out")
    )
    assert run_job().isEmpty()
    data_dir = append_input_files(tmp_path, greeting_posts=messy["greeting_posts"])
    assert_matches_sql(run_job(), data_dir, "stream_daily_greetings")


def test_stream_raises_when_checkpoint_is_missing_for_committed_batches(
    spark, messy_dir, tmp_path
):
    with Store(spark, str(tmp_path)).change() as transaction:
        transaction.notes["duplicate_alerts.last_batch"] = 7
    with pytest.raises(FileNotFoundError, match="_progress"):
        ledgers.stream_duplicate_alerts(spark, messy_dir, str(tmp_path))


def test_unfiled_alert_is_raised_updated_and_retracted_as_portal_lines_arrive(
    spark, tmp_path
):
    booked_at = datetime(2018, 7, 1)
    append_input_files(
        tmp_path,
        purchase_register=[make_ledger_line(1, "A1", 1000, 180, loaded_at=booked_at)],
    )
    arrivals = [
        ("B2", timedelta(days=60), []),
        (None, timedelta(days=60, microseconds=1), ["overdue"]),
        ("a-01", timedelta(days=70), ["filed_late"]),
        ("1", timedelta(days=60), []),
    ]
    for row_id, (invoice_number, delay, expected) in enumerate(arrivals):
        line = make_ledger_line(
            row_id, invoice_number, 1000, 180, loaded_at=booked_at + delay
        )
        data_dir = append_input_files(tmp_path, portal_statement=[line])
        alerts_df = ledgers.stream_unfiled_alerts(
            spark, data_dir, str(tmp_path / "out")
        )
        assert [alert.status for alert in alerts_df.collect()] == expected


def test_streams_clean_up_scratch_data_and_persist_state_on_disk(
    spark, messy, tmp_path
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    for start in range(3):
        data_dir = append_input_files(
            tmp_path, **{name: messy[name][start:30:3] for name in LEDGER_TABLES}
        )
    paths_before = set(checkpoint_dir.glob("*/*"))
    ledgers.stream_live_summary(
        spark, data_dir, str(tmp_path / "live"), TriggerConfig(files_per_batch=1)
    )
    ledgers.stream_duplicate_alerts(spark, data_dir, str(tmp_path / "alerts"))
    assert set(checkpoint_dir.glob("*/*")) <= paths_before
    assert any((tmp_path / "alerts").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
