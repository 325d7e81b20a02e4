"""End-to-end audit jobs. Each writes its results to a new scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollforward.plans.audit.constraints import audit_constraints
from rollforward.sources import raw
from rollforward.sources.warehouse import Warehouse

AUDITED = (
    raw.ACTOR_FILMS,
    raw.GAME_DETAILS,
    raw.DEVICES,
    raw.MATCH_DETAILS,
    raw.MEDALS_MATCHES_PLAYERS,
    raw.GAMES,
)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table that violate its key or domain constraints."""
    dfs_by_table = {table: raw.read_raw(spark, data_dir, table) for table in AUDITED}
    return audit_constraints(Warehouse.scratch(spark), dfs_by_table)
