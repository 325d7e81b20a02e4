"""Enrich rows by calling an external service from the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from rollforward.sources.scratch import materialize

Resolver = Callable[[str], Mapping[str, object]]


def resolve_keys(
    df: DataFrame,
    key_col: str,
    resolver: Resolver,
    fields: Sequence[str],
    max_attempts: int = 1,
    threads: int = 1,
) -> DataFrame:
    """Add the resolver's ``fields`` for each key as strings, or the exception type as ``error`` if all attempts fail.

    Keys in ``df`` should be unique. Responses are materialized to shared storage before this returns, so reading
    the result never repeats a call. Each task makes up to ``threads`` concurrent calls. Exception messages are
    discarded because they often include the request and its credentials.
    """
    output_cols = [*fields, "error"]

    def resolve_with_retry(key: str) -> dict[str, str | None]:
        error_type = None
        for _ in range(max_attempts):
            try:
                response = resolver(key)
                return {
                    name: None if response.get(name) is None else str(response[name])
                    for name in fields
                }
            except Exception as error:
                error_type = type(error).__name__
        return {"error": error_type}

    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                results = list(
                    (pool.map if threads > 1 else map)(
                        resolve_with_retry, batch.column(key_col).to_pylist()
                    )
                )
                for name in output_cols:
                    batch = batch.append_column(
                        name,
                        pa.array([result.get(name) for result in results], pa.string()),
                    )
                yield batch

    schema = StructType(
        [*df.schema, *(StructField(name, StringType()) for name in output_cols)]
    )
    # Calls are slow and keys are small, so set the partition count explicitly rather than by data size.
    repartitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, key_col
    )
    return materialize(repartitioned_df.mapInArrow(resolve_batches, schema))
