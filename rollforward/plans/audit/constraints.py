"""Constraint audit that records violating keys and values and counts violations per table and check."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, zeroifnull

from rollforward.operators.joins import union_all
from rollforward.operators.quality import (
    DOMAIN,
    DUPLICATE_KEY,
    NULL_KEY,
    find_table_violations,
)
from rollforward.sources.tables import Table
from rollforward.sources.warehouse import Warehouse

VIOLATIONS = Table(
    "constraint_offenders",
    "table_name string, check_name string, offender string, row_count bigint",
)


def audit_constraints(
    warehouse: Warehouse, dfs_by_table: Mapping[Table, DataFrame]
) -> DataFrame:
    """Overwrite ``constraint_offenders`` with each table's key and domain constraint violations.

    Returns the checked and violating row counts for every check, including checks that passed.
    """
    warehouse.replace(VIOLATIONS, find_table_violations(dfs_by_table))

    def count_checked_rows(table: Table, df: DataFrame) -> DataFrame:
        check_names = (
            [NULL_KEY, DUPLICATE_KEY, DOMAIN]
            if table.domains
            else [NULL_KEY, DUPLICATE_KEY]
        )
        return df.agg(count("*").alias("checked")).select(
            lit(table.name).alias("table_name"),
            explode(lit(check_names)).alias("check_name"),
            "checked",
        )

    return (
        union_all(count_checked_rows(table, df) for table, df in dfs_by_table.items())
        .unionByName(warehouse.read(VIOLATIONS), allowMissingColumns=True)
        .groupBy("table_name", "check_name")
        .agg(
            F.sum("checked").alias("checked_rows"),
            F.sum(zeroifnull("row_count")).alias("violating_rows"),
        )
    )
