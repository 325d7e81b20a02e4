"""Data quality checks for primary key and domain constraints, and column profiling."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline,
    length,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from rollforward.operators.joins import union_all
from rollforward.sources.tables import Table

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
DOMAIN = "domain"


class ConstraintError(ValueError):
    """Raised when a table violates a primary key or domain constraint."""


def constraint_offenders(
    df: DataFrame,
    keys: Sequence[str],
    domains: Mapping[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Return ``check_name``, ``offender`` and ``row_count`` for each null key, duplicate key and domain violation.

    ``offender`` holds the offending key or values as JSON. Nulls never violate a domain constraint.
    """
    domains = domains or {}
    key_check = when(_any_of(col(name).isNull() for name in keys), NULL_KEY).otherwise(
        DUPLICATE_KEY
    )
    violates_domain = _any_of(
        ~col(name).isin(list(values)) for name, values in domains.items()
    )
    check_name = col("check_name")
    json_exprs = [
        to_json(name, {"ignoreNullFields": "false"}) for name in ("_key", "_values")
    ]
    # Emit rows with a domain violation twice so that all checks share one scan and one shuffle.
    checks = when(violates_domain, array(key_check, lit(DOMAIN))).otherwise(
        array(key_check)
    )
    return (
        df.withColumn("check_name", explode(checks))
        .groupBy(
            check_name,
            when(check_name != DOMAIN, struct(*keys)).alias("_key"),
            when(check_name == DOMAIN, struct(*domains)).alias("_values"),
        )
        .agg(count("*").alias("row_count"))
        .filter((check_name != DUPLICATE_KEY) | (col("row_count") > 1))
        .select(check_name, coalesce(*json_exprs).alias("offender"), "row_count")
    )


def find_table_violations(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Run ``constraint_offenders`` with each table's declared constraints, tagging the results with ``table_name``."""
    return union_all(
        constraint_offenders(df, table.key, table.domains).withColumn(
            "table_name", lit(table.name)
        )
        for table, df in table_dfs.items()
    )


def validate_constraints(table_dfs: Mapping[Table, DataFrame]) -> None:
    """Raise ``ConstraintError`` if any table violates its declared key or domain constraints."""
    description = concat_ws(" ", "table_name", "check_name", "offender")
    violation_count, example = (
        find_table_violations(table_dfs)
        .agg(F.sum("row_count"), F.min(description))
        .first()
    )
    if violation_count:
        raise ConstraintError(
            f"{violation_count} rows break a constraint, such as: {example}"
        )


def profile_columns(table_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per table and column, plus total code points for string columns.

    Cells are pre-aggregated by value, so each table is scanned once and all tables share the same two shuffles.
    """
    value, cell_count = col("value"), col("cells")
    group_cols = ["table_name", "column_name", "is_text"]
    return (
        union_all(
            _unpivot_cells(df).withColumn("table_name", lit(name))
            for name, df in table_dfs.items()
        )
        .groupBy(*group_cols, "value")
        .agg(F.sum(cell_count).alias("cells"))
        .groupBy(*group_cols)
        .agg(
            F.sum(cell_count).alias("row_count"),
            F.sum(when(value.isNull(), cell_count).otherwise(0)).alias("null_count"),
            count(value).alias("distinct_count"),
            when(
                col("is_text"), coalesce(F.sum(length(value) * cell_count), lit(0))
            ).alias("text_length"),
        )
        .drop("is_text")
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot all cells as strings, adding a zero-count row per column so that empty tables are still profiled."""

    def cast_to_string(field: StructField) -> Column:
        is_timestamp = isinstance(field.dataType, TimestampType)
        return (unix_micros(field.name) if is_timestamp else col(field.name)).cast(
            "string"
        )

    def build_cell(field: StructField, value: Column, cell_count: int) -> Column:
        is_text = lit(isinstance(field.dataType, StringType)).alias("is_text")
        column_name = lit(field.name).alias("column_name")
        return struct(
            column_name, is_text, value.alias("value"), lit(cell_count).alias("cells")
        )

    data_cells = array(
        *[build_cell(field, cast_to_string(field), 1) for field in df.schema]
    )
    placeholder_cells = array(
        *[build_cell(field, lit(None).cast("string"), 0) for field in df.schema]
    )
    return df.select(inline(data_cells)).unionByName(
        df.sparkSession.tvf.inline(placeholder_cells)
    )
