"""End-to-end CLI tests, from argument parsing to persisted output."""

from __future__ import annotations

import inspect
import os
import subprocess
import sys
from pathlib import Path

import pytest

from rollforward import cli
from rollforward.jobs import RAW_INPUTS, STORED_INPUTS, get_job_name
from rollforward.plans.traffic.queries import COMPARED_HOSTS
from rollforward.plans.traffic.sessions import SESSION_EVENTS
from rollforward.plans.traffic.sql import COMPARE_HOSTS
from rollforward.plans.web.hosts import HOST_MONTHS
from rollforward.plans.web.sql import HOST_MONTHLY_ARRAYS_STEP
from rollforward.sources import raw
from rollforward.streaming.sql import STREAM_ENRICH_TRAFFIC, STREAM_SESSIONS_UPSERT
from tests.comparing import assert_matches_sql, assert_same_rows


def test_load(warehouse, odd_dir):
    storage_args = [
        "--data",
        odd_dir,
        "--warehouse",
        warehouse.location,
        "--database",
        warehouse.database,
    ]
    for day in ("2023-01-01", "2023-01-02"):
        cli.main(["load", "load_monthly_arrays_day", *storage_args, "--day", day])
    assert_matches_sql(warehouse.read(HOST_MONTHS), odd_dir, HOST_MONTHLY_ARRAYS_STEP)


def test_new_process_closes_sessions_left_open_by_stream(
    spark, warehouse, sample_dir, tmp_path
):
    raw.read_raw(spark, sample_dir, raw.TRAFFIC_MESSAGES).write.parquet(
        f"{tmp_path}/topic"
    )
    common_args = [
        "--checkpoint",
        f"{tmp_path}/checkpoint",
        "--warehouse",
        warehouse.location,
        "--no-metrics",
    ]
    cli.main(
        ["stream", "sessions", "--source", f"{tmp_path}/topic", "--once", *common_args]
    )
    environment = {**os.environ, "PYTHONPATH": str(Path(cli.__file__).parents[1])}
    command = [
        sys.executable,
        "-m",
        "rollforward",
        "load",
        "close_open_sessions",
        *common_args,
    ]
    command += ["--conf", "spark.sql.shuffle.partitions=2"]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
    assert_matches_sql(
        warehouse.read(SESSION_EVENTS), sample_dir, STREAM_SESSIONS_UPSERT
    )


def test_sql_command_supports_get_location(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    statement = """SELECT message_id, get_location(get_json_object(payload, '$.ip')) AS geodata FROM traffic_messages
        WHERE json_object_keys(payload) IS NOT NULL"""
    cli.main(
        ["sql", "--data", sample_dir, "--statement", statement, "--output", output_path]
    )
    expected_sql = f"SELECT message_id, geodata FROM ({STREAM_ENRICH_TRAFFIC})"
    assert_matches_sql(spark.read.parquet(output_path), sample_dir, expected_sql)


def test_report_reads_warehouse_table(spark, warehouse, odd_dir, tmp_path):
    storage_args = ["--warehouse", warehouse.location, "--database", warehouse.database]
    output_path = str(tmp_path / "result")
    cli.main(["load", "rebuild_sessions", "--data", odd_dir, *storage_args])
    cli.main(
        [
            "report",
            "host_comparison",
            *storage_args,
            "--output",
            output_path,
            "--hosts",
            *COMPARED_HOSTS,
        ]
    )
    assert_matches_sql(spark.read.parquet(output_path), odd_dir, COMPARE_HOSTS)


def test_second_refresh_retries_only_failed_lookups(
    spark, warehouse, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cli,
        "http_resolver",
        lambda *_: lambda address: {"country_code": str(int(address[-1:]))},
    )
    storage_args = [
        "--data",
        odd_dir,
        "--warehouse",
        warehouse.location,
        "--database",
        warehouse.database,
    ]
    origins = []
    for output_path in (str(tmp_path / "first"), str(tmp_path / "second")):
        cli.main(
            [
                "load",
                "refresh_locations",
                *storage_args,
                "--resolver",
                "unused",
                "--output",
                output_path,
            ]
        )
        origins.append(
            {row.origin for row in spark.read.parquet(output_path).collect()}
        )
    assert "resolved" in origins[0] and origins[1] == origins[0] - {"resolved"}


def test_report_accepts_user_supplied_table(spark, odd_dir, tmp_path):
    assignments_path = str(tmp_path / "cells")
    output_path = str(tmp_path / "result")
    spark.createDataFrame(
        [(1, "old"), (2, "old"), (3, "new")], "user_id bigint, cell string"
    ).write.parquet(assignments_path)
    args = [
        "--data",
        odd_dir,
        "--assignments",
        assignments_path,
        "--control",
        "old",
        "--output",
        output_path,
    ]
    cli.main(["report", "experiment_readout", *args])
    assert_same_rows(
        spark.read.parquet(output_path).select("cell", "user_count"),
        [("old", 2), ("new", 1)],
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_job_is_documented_and_exposes_required_parameters(command, capsys):
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    injected_params = {
        "spark",
        "data_dir",
        "warehouse",
        "store",
        "options",
        "messages",
        *RAW_INPUTS,
        *STORED_INPUTS,
    }
    parser = cli.build_arg_parser()
    for job in cli.COMMANDS[command].jobs:
        assert f"| `{get_job_name(job)}` |" in jobs_doc
        with pytest.raises(SystemExit):
            parser.parse_args([command, get_job_name(job), "--help"])
        usage = capsys.readouterr().out
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.default is parameter.empty and name not in injected_params:
                assert f"--{name.replace('_', '-')} " in usage
