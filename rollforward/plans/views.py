"""Temporary views of the raw tables and a location lookup function for Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollforward.plans.traffic.messages import EMPTY_GEODATA, decode, geodata
from rollforward.sources.files import Folder
from rollforward.sources.raw import IP_LOCATIONS, RAW_TABLES, TRAFFIC_MESSAGES, read_raw


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register a temporary view for each raw table in ``data_dir``, and the ``get_location(ip)`` function.

    The ``decoded_messages`` view exposes the fields of each message that is a JSON object. ``get_location`` is a
    SQL UDF, so Spark plans its calls as a single join instead of a lookup per row.
    """
    file_names = Folder(spark, data_dir).names()
    for table in RAW_TABLES:
        if f"{table.name}.parquet" in file_names:
            read_raw(spark, data_dir, table).createOrReplaceTempView(table.name)
    decoded = decode(
        read_raw(spark, data_dir, TRAFFIC_MESSAGES),
        "url",
        "referrer",
        "user_agent",
        "headers",
    )
    decoded.filter("is_object").drop("is_object", "payload").createOrReplaceTempView(
        "decoded_messages"
    )
    geodata(read_raw(spark, data_dir, IP_LOCATIONS)).createOrReplaceTempView(
        "ip_geodata"
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION get_location(address STRING) RETURNS STRING
        RETURN coalesce((SELECT any_value(geodata) FROM ip_geodata WHERE ip = address), '{EMPTY_GEODATA}')"""
    )


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register the temporary views and run a SQL statement against them."""
    register_views(spark, data_dir)
    return spark.sql(statement)
