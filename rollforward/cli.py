"""Command-line interface: ``query``, ``load``, ``report`` and ``stream``, which each take a job name, and ``sql``.

A job's flags are generated from its function signature. Raw table parameters are read from ``--data``, and stored
table parameters from the warehouse or database. Secrets are read only from environment variables.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import typing
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollforward.jobs import (
    LOADS,
    QUERIES,
    RAW_INPUTS,
    REPORTS,
    STORED_INPUTS,
    STREAMS,
    Job,
    get_job_name,
)
from rollforward.operators.resolve import Resolver
from rollforward.plans.traffic.locations import http_resolver
from rollforward.plans.views import run_sql
from rollforward.session import build_session
from rollforward.sources.database import Database
from rollforward.sources.raw import read_raw
from rollforward.sources.topics import FolderTopic, KafkaTopic, Topic
from rollforward.sources.warehouse import Warehouse
from rollforward.streaming.runtime import StreamOptions, get_observed_counts


class Command(typing.NamedTuple):
    summary: str
    jobs: Sequence[Job]


COMMANDS = {
    "query": Command("run a job from the raw tables to its result", QUERIES),
    "load": Command("change the tables of a warehouse or database", LOADS),
    "report": Command("answer from stored tables", REPORTS),
    "stream": Command("start a stream job", STREAMS),
}

PROGRESS_SECONDS = 600

log = logging.getLogger("rollforward")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it returns a DataFrame, write it to ``--output`` or show its first rows."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    flags = build_arg_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in flags.conf)
    spark = SparkSession.getActiveSession() or build_session(
        f"rollforward {get_job_name(flags.job)}", settings=settings
    )

    param_names = list(inspect.signature(flags.job).parameters)
    job_args = (
        [_read_stream_source(spark, flags, param_names.pop(0))]
        if flags.command == "stream"
        else []
    )
    job_kwargs = {
        name: value
        for name in param_names
        if (value := _resolve_argument(spark, flags, name)) is not None
    }
    result = flags.job(*job_args, **job_kwargs)

    if isinstance(result, StreamingQuery):
        while not result.awaitTermination(PROGRESS_SECONDS):
            log.info("recent batches: %s", dict(get_observed_counts(result)))
        log.info("stream ended: %s", dict(get_observed_counts(result)))
    elif isinstance(result, DataFrame) and flags.output:
        result.write.parquet(flags.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)


def build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollforward", description="Warehouse models, reports and stream jobs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        job_parsers = commands.add_parser(name, help=command.summary).add_subparsers(
            required=True, metavar="JOB"
        )
        for job in command.jobs:
            doc = inspect.getdoc(job).replace("``", "")
            summary = doc.splitlines()[0].replace("%", "%%")
            _add_job_arguments(
                job_parsers.add_parser(
                    get_job_name(job), help=summary, description=doc
                ),
                job,
                name == "stream",
            )
    _add_job_arguments(
        commands.add_parser("sql", help="run Spark SQL on the raw tables"),
        run_sql,
        is_stream=False,
    )
    return parser


def topic(address: str) -> Topic:
    """Parse ``kafka:NAME`` as a Kafka topic configured from the environment, and any other address as a directory."""
    if not address.startswith("kafka:"):
        return FolderTopic(address)
    return KafkaTopic(
        servers=os.environ["ROLLFORWARD_KAFKA_SERVERS"],
        name=address.removeprefix("kafka:"),
        username=os.environ.get("ROLLFORWARD_KAFKA_USER"),
        password=os.environ.get("ROLLFORWARD_KAFKA_PASSWORD", ""),
        group_prefix=os.environ.get("ROLLFORWARD_KAFKA_GROUP"),
    )


def resolver(endpoint: str) -> Resolver:
    api_key = os.environ.get("ROLLFORWARD_RESOLVER_KEY")
    return http_resolver(endpoint, {"key": api_key} if api_key else None)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or UTC)


_FLAG_TYPES = {
    int: {"type": int},
    str: {},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": instant, "metavar": "INSTANT"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    DataFrame: {"metavar": "PARQUET"},
    Topic: {"type": topic, "help": "kafka:NAME or a folder"},
    Resolver: {"type": resolver, "help": "the address of a JSON geolocation service"},
}


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Job, is_stream: bool
) -> None:
    parser.set_defaults(job=job)
    parameters = list(inspect.signature(job).parameters.values())[
        1 if is_stream else 0 :
    ]
    _add_io_arguments(parser, {parameter.name: parameter for parameter in parameters})
    if is_stream:
        parser.add_argument(
            "--source",
            required=True,
            help="a folder of arriving Parquet files, or kafka:NAME",
        )
        parser.add_argument(
            "--interval", type=seconds, default="10", help="seconds between batches"
        )
        parser.add_argument(
            "--once", action="store_const", dest="interval", help="stop when caught up"
        )
        parser.add_argument(
            "--state-partitions",
            type=int,
            help="tasks that hold the state; by default one per core",
        )
    for parameter in parameters:
        param_type = _get_param_type(job, parameter.name)
        if param_type in _FLAG_TYPES and parameter.name not in (
            "data_dir",
            *RAW_INPUTS,
            *STORED_INPUTS,
        ):
            required = parameter.default is inspect.Parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                **_FLAG_TYPES[param_type],
            )
    if _get_param_type(job, "return") is DataFrame:
        parser.add_argument("--output", help="a new folder for the result")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def _add_io_arguments(
    parser: argparse.ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    """Add the input and output location flags needed by a job with these parameters."""
    param_names = parameters.keys()
    if param_names & {"data_dir", *RAW_INPUTS}:
        parser.add_argument(
            "--data", dest="data_dir", required=True, help="the folder of raw tables"
        )
    if "options" in param_names:
        parser.add_argument(
            "--checkpoint", required=True, help="the stream's folder on shared storage"
        )
    if store_params := param_names & {"warehouse", "store", *STORED_INPUTS}:
        parser.set_defaults(jdbc=False)
        is_required = any(
            parameters[name].default is inspect.Parameter.empty for name in store_params
        )
        store_group = parser.add_mutually_exclusive_group(required=is_required)
        store_group.add_argument("--warehouse", help="the warehouse's folder")
        if param_names & {"store", "sessions"}:
            store_group.add_argument(
                "--jdbc",
                action="store_true",
                help="use the database in ROLLFORWARD_JDBC_URL",
            )
        parser.add_argument(
            "--database", default="marts", help="the warehouse's name in the catalog"
        )
        parser.add_argument("--table-format", default="parquet")
        parser.add_argument("--buckets", type=int, default=16)


def _read_stream_source(
    spark: SparkSession, flags: argparse.Namespace, name: str
) -> DataFrame:
    """Stream the raw table named by the job's first parameter, or topic messages if there is no such table."""
    if name in RAW_INPUTS:
        return spark.readStream.schema(RAW_INPUTS[name].columns).parquet(flags.source)
    return topic(flags.source).stream(spark)


def _resolve_argument(
    spark: SparkSession, flags: argparse.Namespace, name: str
) -> object:
    """Return the value for a job parameter, or ``None`` to use its default."""
    if name == "spark":
        return spark
    if name in ("store", "warehouse"):
        return _create_store(spark, flags) if flags.warehouse or flags.jdbc else None
    if name == "options":
        stream_args = [
            getattr(flags, flag, None) for flag in ("interval", "state_partitions")
        ]
        return StreamOptions(_to_absolute_path(flags.checkpoint), *stream_args)
    if name in RAW_INPUTS:
        return read_raw(spark, flags.data_dir, RAW_INPUTS[name])
    if name in STORED_INPUTS:
        return _create_store(spark, flags).read(STORED_INPUTS[name])
    value = getattr(flags, name, None)
    return (
        spark.read.parquet(value)
        if value and _get_param_type(flags.job, name) is DataFrame
        else value
    )


def _create_store(
    spark: SparkSession, flags: argparse.Namespace
) -> Warehouse | Database:
    if not flags.jdbc:
        return Warehouse(
            spark,
            flags.database,
            _to_absolute_path(flags.warehouse),
            flags.table_format,
            flags.buckets,
        )
    credentials = {
        key: os.environ.get(f"ROLLFORWARD_JDBC_{key.upper()}")
        for key in ("user", "password")
    }
    return Database(
        spark,
        os.environ["ROLLFORWARD_JDBC_URL"],
        {k: v for k, v in credentials.items() if v},
    )


def _get_param_type(job: Job, name: str) -> object:
    """Return a parameter's type hint with any ``| None`` removed."""
    hint = typing.get_type_hints(job)[name]
    return typing.get_args(hint)[0] if NoneType in typing.get_args(hint) else hint


def _to_absolute_path(path: str) -> str:
    return path if ":" in path else os.path.abspath(path)
