"""Decode and enrich the traffic topic's JSON messages. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_json, when

from rollforward.functions.evaluation import evaluate_once
from rollforward.functions.text import parse_json_fields
from rollforward.functions.times import parse_instant, utc_date
from rollforward.operators.joins import HotKeys, salted_join
from rollforward.sources.tables import Table

# Payload fields required for a valid hit, and the mapping from output location fields to their source columns.
REQUIRED_HIT_FIELDS = ["ip", "host", "event_time"]
LOCATION_FIELDS = {
    "country": "country_code",
    "state": "region_name",
    "city": "city_name",
}

LOOKUP_SUCCESS_CODE = 200
EMPTY_GEODATA = "{}"

PROCESSED_EVENTS = Table(
    "processed_events",
    "message_id bigint, ip string, event_timestamp timestamp, referrer string, host string, url string, geodata string",
    key=["message_id"],
    partition_by="event_day",
    partition_value=lambda: utc_date(col("event_timestamp")),
    in_batches=True,
)


def decode(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse ip, host, event_time and ``extra_fields`` from the payload; add ``is_object`` and ``event_timestamp``."""
    return (
        messages.withColumn(
            "body",
            evaluate_once(
                parse_json_fields(col("payload"), [*REQUIRED_HIT_FIELDS, *extra_fields])
            ),
        )
        .withColumn(
            "event_timestamp", evaluate_once(parse_instant(col("body.event_time")))
        )
        .select(
            *messages.columns,
            col("body").isNotNull().alias("is_object"),
            "body.*",
            "event_timestamp",
        )
    )


def is_valid_hit() -> Column:
    """Return whether a decoded message has an IP address, a host and a valid timestamp."""
    return expr("ip IS NOT NULL AND host IS NOT NULL AND event_timestamp IS NOT NULL")


def hits(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode messages and keep only valid hits."""
    return decode(messages, *extra_fields).filter(is_valid_hit())


def validation_status() -> Column:
    """Return the reason a decoded message fails validation, or ``ok`` if it passes."""
    return (
        when(~col("is_object"), "malformed")
        .when(col("event_timestamp").isNull(), "bad_time")
        .when(is_valid_hit(), "ok")
        .otherwise("no_key")
    )


def places(ip_locations: DataFrame) -> DataFrame:
    """Return ``country``, ``state`` and ``city`` for each successful IP lookup, replacing nulls with empty strings."""
    fields = [
        coalesce(column, lit("")).alias(name)
        for name, column in LOCATION_FIELDS.items()
    ]
    return ip_locations.filter(col("status_code") == LOOKUP_SUCCESS_CODE).select(
        "ip", *fields
    )


def geodata(ip_locations: DataFrame) -> DataFrame:
    """Return each geolocated IP address with its location serialized as JSON in ``geodata``."""
    return places(ip_locations).select(
        "ip", to_json(struct(*LOCATION_FIELDS)).alias("geodata")
    )


def enrich_with_geodata(
    decoded: DataFrame, ip_locations: DataFrame, hot_ips: HotKeys | None = None
) -> DataFrame:
    """Keep messages that are JSON objects and add ``geodata``, using an empty object for unknown locations."""
    joined = salted_join(
        decoded.filter("is_object"), places(ip_locations), ["ip"], hot_ips, how="left"
    )
    location_json = when(
        col("country").isNotNull(), to_json(struct(*LOCATION_FIELDS))
    ).otherwise(EMPTY_GEODATA)
    return joined.withColumn("geodata", location_json).drop(*LOCATION_FIELDS)


def encode(enriched: DataFrame) -> DataFrame:
    """Serialize enriched hits as outgoing JSON messages, omitting null fields."""
    valid_time = when(col("event_timestamp").isNotNull(), col("event_time")).alias(
        "event_timestamp"
    )
    payload = to_json(
        struct("ip", valid_time, "referrer", "host", "url", "geodata"),
        {"ignoreNullFields": "true"},
    )
    return enriched.select("message_id", payload.alias("payload"))
