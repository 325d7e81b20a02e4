"""Message topics, read as streaming DataFrames with ``message_id``, ``arrived_at`` and ``payload`` columns."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, shiftleft

from rollforward.sources.files import Folder
from rollforward.sources.raw import TRAFFIC_MESSAGES

_OFFSET_BITS = 48


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame: ...

    def publish(self, messages: DataFrame, batch_name: str) -> None: ...


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Uses SASL_SSL when ``username`` is set. Requires the Spark Kafka connector.

    Attributes:
        starting_offsets: the offsets to start from when the stream has no checkpoint.
        batch_messages: the maximum number of messages per micro-batch, which limits batch size during a backlog.
    """

    servers: str
    name: str
    username: str | None = field(default=None, repr=False)
    password: str = field(default="", repr=False)
    group_prefix: str | None = None
    starting_offsets: str = "latest"
    batch_messages: int = 10_000_000

    def connection_options(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username is None:
            return options
        login = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return options | {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"org.apache.kafka.common.security.plain.PlainLoginModule required {login};",
        }

    def read_options(self) -> dict[str, str]:
        group_options = (
            {"groupIdPrefix": self.group_prefix} if self.group_prefix else {}
        )
        return (
            self.connection_options()
            | group_options
            | {
                "subscribe": self.name,
                "startingOffsets": self.starting_offsets,
                "maxOffsetsPerTrigger": str(self.batch_messages),
            }
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish with at-least-once delivery. Replayed batches are resent, so consumers should deduplicate by key."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.connection_options(), topic=self.name
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files. Each batch is published exactly once."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(TRAFFIC_MESSAGES.columns).parquet(
            self.path, recursiveFileLookup=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        Folder(spark, self.path).create()
        return spark.read.schema(TRAFFIC_MESSAGES.columns).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Write the batch to a hidden staging directory and rename it into place, unless it is already published."""
        topic_dir = Folder(messages.sparkSession, self.path)
        if not (topic_dir / batch_name).exists():
            staging_dir = topic_dir / f"_{uuid.uuid4().hex}"
            timestamped_df = messages.select(
                "message_id", current_timestamp().alias("arrived_at"), "payload"
            )
            timestamped_df.write.parquet(staging_dir.path)
            staging_dir.move_to(topic_dir / batch_name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID encodes the partition and offset, so it is stable across replays."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by message ID."""
    return messages.select(
        col("message_id").cast("string").alias("key"), col("payload").alias("value")
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
