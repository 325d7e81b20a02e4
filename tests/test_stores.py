"""Tests for warehouse tables, database tables, CSV feeds and Kafka topics."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.functions import lit

from rollforward.operators.quality import (
    ConstraintError,
    constraint_offenders,
    profile_columns,
    validate_constraints,
)
from rollforward.sources.files import MissingColumnError, read_csv, write_csv
from rollforward.sources.ledger import MissingSnapshotError, read_snapshot
from rollforward.sources.scratch import materialize, get_checkpoint_dir
from rollforward.sources.tables import Table
from rollforward.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from tests.comparing import assert_same_rows
from tests.odd_tables import TEXTS

ITEMS = Table(
    "items", "year int, id int, label string", key=["id"], partition_by="year"
)
READINGS = Table(
    "readings",
    "at timestamp, host string, note string, mean decimal(10, 2), day date",
    key=["at", "host"],
)

# Dummy credentials for tests only.
USER, PASSWORD = "someone", 'not-a-"real"-secret'


def items(spark, *rows):
    return spark.createDataFrame(list(rows), ITEMS.columns)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_resolves_columns_by_name_and_drops_old_partitions(
    spark, warehouse, table_format
):
    warehouse = replace(warehouse, table_format=table_format)
    warehouse.append(ITEMS, items(spark, (1, 1, "a"), (2, 2, "b")))
    warehouse.replace(ITEMS, items(spark, (2, 3, "c")).select("label", "id", "year"))
    assert_same_rows(warehouse.read(ITEMS), [(2, 3, "c")])


def test_replace_partitions_clears_listed_partitions_without_new_rows(spark, warehouse):
    warehouse.replace(ITEMS, items(spark, (1, 1, "a"), (2, 2, "b"), (None, 3, "c")))
    replacement_df = warehouse.read(ITEMS, [1]).withColumn("year", lit(3))
    warehouse.replace_partitions(ITEMS, replacement_df, [2, 3, None])
    assert_same_rows(warehouse.read(ITEMS), [(1, 1, "a"), (3, 1, "a")])


def test_upsert_does_not_rewrite_unaffected_partitions(spark, warehouse):
    warehouse.replace(ITEMS, items(spark, (1, 1, "a"), (None, 2, "b"), (None, 3, "c")))
    files_before = warehouse.read(ITEMS, [1]).inputFiles()
    for _ in range(2):
        warehouse.upsert(ITEMS, items(spark, (None, 2, None), (4, 4, "d")))
    assert_same_rows(
        warehouse.read(ITEMS),
        [(1, 1, "a"), (None, 2, None), (None, 3, "c"), (4, 4, "d")],
    )
    assert warehouse.read(ITEMS, [1]).inputFiles() == files_before
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_apply_changes_can_delete_last_row_in_partition(spark, warehouse):
    warehouse.replace(ITEMS, items(spark, (1, 1, "a"), (2, 2, "b"), (2, 3, "c")))
    warehouse.apply_changes(
        ITEMS,
        items(spark, (1, 1, "a"), (2, 2, "b")).withColumn("operation", lit("delete")),
    )
    assert_same_rows(warehouse.read(ITEMS), [(2, 3, "c")])


def test_existing_tables_are_discovered_by_location(spark, warehouse):
    warehouse.replace(ITEMS, items(spark, (1, 1, "a")))
    assert_same_rows(
        replace(warehouse, database=f"{warehouse.database}_again").read(ITEMS),
        [(1, 1, "a")],
    )


def test_read_rejects_bucket_count_mismatch(spark, warehouse):
    bucketed_table = Table("bucketed", ITEMS.columns, bucket_by="id")
    warehouse.replace(bucketed_table, items(spark, (1, 1, "a")))
    with pytest.raises(ValueError, match="16-buckets, not in 4"):
        replace(warehouse, database=f"{warehouse.database}_again", buckets=4).read(
            bucketed_table
        )


def test_read_snapshot_raises_for_skipped_period(spark, warehouse):
    assert read_snapshot(warehouse, ITEMS, 2).isEmpty()
    warehouse.replace(ITEMS, items(spark, (1, 1, "a")))
    with pytest.raises(MissingSnapshotError):
        read_snapshot(warehouse, ITEMS, 2)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_constraint_violations_are_reported(spark):
    items_df = items(
        spark, (1, 1, "a"), (1, 1, "z"), (1, None, None), (1, None, ""), (1, 2, "a")
    )
    assert_same_rows(
        constraint_offenders(items_df, ["id"], {"label": ["a"]}),
        [
            ("duplicate_key", '{"id":1}', 2),
            ("null_key", '{"id":null}', 2),
            ("domain", '{"label":"z"}', 1),
            ("domain", '{"label":""}', 1),
        ],
    )
    validate_constraints({ITEMS: items_df.filter("id = 2")})
    with pytest.raises(ConstraintError, match="4 rows .* items duplicate_key"):
        validate_constraints({ITEMS: items_df})


def test_profile_includes_empty_tables(spark):
    items_df = items(spark, (1, 1, "é\U0001f600"), (1, 1, "É"), (1, None, None)).drop(
        "year"
    )
    assert_same_rows(
        profile_columns({"some": items_df, "none": items_df.limit(0)}),
        [("some", "id", 3, 1, 1, None), ("some", "label", 3, 1, 2, 3)]
        + [("none", "id", 0, 0, 0, None), ("none", "label", 0, 0, 0, 0)],
    )


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    schema = "text string, at timestamp"
    timestamp = datetime(2022, 10, 1, 1, 2, 3, 456789, UTC)
    rows = [
        (text, timestamp) for text in [*TEXTS, "a\r\nb", "\r", '\\"', "#note", "null"]
    ] + [(None, None)]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "feed"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "feed"), schema),
        [(text or None, ts) for text, ts in rows],
    )


def test_csv_types_are_inferred_only_without_schema(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("id,tag\n1,007\n")
    assert_same_rows(read_csv(spark, str(tmp_path)), [(1, 7)])
    assert_same_rows(read_csv(spark, str(tmp_path), "id int, tag string"), [(1, "007")])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "id int, tag boolean").collect()


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_columns_are_resolved_by_name_per_file(spark, tmp_path, line_breaks):
    files = {
        "plain": "id,tag\n1,a\n",
        "turned [100%]": "tag,id\r\nb,2\r\n",
        "wide": 'x,"id",x,tag\n"y, z",3,,c\n',
    }
    for name, text in {**files, "blank": ""}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    assert_same_rows(
        read_csv(spark, str(tmp_path), "id int, tag string", line_breaks),
        [(1, "a"), (2, "b"), (3, "c")],
    )
    (tmp_path / "short.csv").write_text("id,label\n")
    with pytest.raises(MissingColumnError, match="short.csv lacks the column tag"):
        read_csv(spark, str(tmp_path), "id int, tag string")


def test_authenticated_topic_uses_sasl_and_starts_from_latest_offset():
    options = KafkaTopic("broker.example:9093", "hits", USER, PASSWORD).read_options()
    assert (options["subscribe"], options["startingOffsets"]) == ("hits", "latest")
    assert (options["kafka.security.protocol"], options["kafka.sasl.mechanism"]) == (
        "SASL_SSL",
        "PLAIN",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="someone" password="not-a-\\"real\\"-secret";'
    )
    assert (
        "kafka.security.protocol"
        not in KafkaTopic("broker.example:9092", "hits").read_options()
    )


def test_kafka_record_ids_are_unique_across_partitions(spark):
    records_df = spark.createDataFrame(
        [(0, 5, None, "é".encode()), (1, 5, None, None)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    assert_same_rows(
        to_kafka_records(from_kafka_records(records_df)),
        [("5", "é"), (str(2**48 + 5), None)],
    )
