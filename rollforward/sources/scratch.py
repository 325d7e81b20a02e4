"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollforward.session import session_settings


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollforward-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/rollforward-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage and fixes nondeterministic values: all downstream readers see the same rows, and
    recovering from executor loss requires only a file read instead of recomputation.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on entry and unpersist on exit. An already cached DataFrame is left as is."""
    if rows.is_cached:
        yield rows
        return
    # Let AQE coalesce partitions. Otherwise the cache keeps every shuffle partition, however small the data is.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
