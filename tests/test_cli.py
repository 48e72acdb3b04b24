"""Tests for running jobs through the CLI."""

import pytest

from crossfoot import cli, labels
from crossfoot.sources.store import Store
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("daily_greeting_count", "daily_greeting_count"),
        ("count_trend", "count_trend"),
        ("stream_daily_greetings", "daily_greetings"),
    ],
)
def test_cli_writes_job_output(spark, messy_dir, tmp_path, capsys, job, table):
    cli.main(["jobs"])
    assert job in capsys.readouterr().out
    cli.main(["run", job, "--data", messy_dir, "--output", str(tmp_path)])
    assert capsys.readouterr().out == f"tables: {table}\n"
    cli.main(["folders", table, "--output", str(tmp_path)])
    output_dirs = [line.split("\t")[1] for line in capsys.readouterr().out.splitlines()]
    assert_matches_sql(spark.read.parquet(*output_dirs), messy_dir, job)


def test_rules_option_overrides_default_rules(spark, messy_dir, tmp_path):
    path_args = ["--data", messy_dir, "--output", str(tmp_path)]
    cli.main(["run", "reconcile_detail", *path_args, "--rules", "corrected"])
    output_df = Store(spark, str(tmp_path)).read(labels.MAIN_OUTPUT)
    assert_matches_sql(output_df, messy_dir, "reconcile_corrected")


@pytest.mark.parametrize("option", [["--tolerance", "5"], ["--every", "1 minute"]])
def test_rejects_option_unsupported_by_job(option):
    with pytest.raises(SystemExit, match="of count_trend cannot be changed"):
        cli.main(["run", "count_trend", "--data", "tables", "--output", "out", *option])
