"""Corpus-wide line deduplication, backed by an index that supports document upserts and deletes.

Exact reference counts track each line's document frequency. Sharded cuckoo filters hold the lines whose count has
reached the threshold: a line is inserted when its count reaches the threshold and deleted when it falls below. The
filters discard nearly all lines before any shuffle, and the remaining candidates are verified against the counts.

Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line with surrounding
whitespace stripped and A-Z lowercased, stored as 128 bits of its SHA-256. Blank lines are never removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    zeroifnull,
)

from rollforward.llm.cuckoo import CuckooFilter, may_contain
from rollforward.llm.rows import (
    ROW_KEY,
    join_doc_results,
    select_keyed_text,
    stored,
    unpack_docs,
)
from rollforward.llm.words import split_batches
from rollforward.operators.joins import skew_join

MIN_DOCS = 10
NUM_SHARDS = 1024
MAX_BROADCAST_BYTES = 64 << 20

_LINE_KEY = ["key_high", "key_low"]
_TABLE_SCHEMAS = {
    "references": "doc_id bigint, key_high bigint, key_low bigint, change bigint",
    "counts": "key_high bigint, key_low bigint, change bigint",
    "filters": "shard int, slots array<smallint>",
}


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. Updates return a new snapshot and leave this one usable.

    ``references`` (document-key pairs) and ``counts`` (documents per key) are logs of signed deltas, so an update
    writes only what changed. ``save`` compacts them.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int = MIN_DOCS, shards: int = NUM_SHARDS
    ) -> LineIndex:
        """Create an empty index with threshold ``min_docs``. Each shard's frequent keys must fit in one task."""
        if min_docs < 1 or shards < 1:
            raise ValueError("min_docs and shards must be positive")
        tables = {
            name: spark.createDataFrame([], schema).limit(0)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, min_docs=min_docs, shards=shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by ``save``."""
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, **settings)

    def save(self, path: str) -> LineIndex:
        """Write this snapshot to a new directory. Settings are written last so a partial write can't be loaded."""
        spark = self.filters.sparkSession
        _sum_net_changes(self.references).write.parquet(f"{path}/references")
        _sum_net_changes(self.counts).write.parquet(f"{path}/counts")
        self.filters.write.parquet(f"{path}/filters")
        settings = [
            lit(self.min_docs).alias("min_docs"),
            lit(self.shards).alias("shards"),
        ]
        spark.range(1).select(*settings).write.parquet(f"{path}/settings")
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Upsert documents by ``doc_id``. This operation is idempotent.

        Rows that share an id count as one document with the union of their lines. Rows with a null id are ignored.
        """
        docs = select_keyed_text(docs).filter(col("doc_id").isNotNull())
        return self._replaced(
            docs.select("doc_id"),
            _extract_line_keys(docs).select("doc_id", *_LINE_KEY).distinct(),
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``, as if they had never been inserted. Unknown ids are ignored."""
        return self._replaced(
            doc_ids.select("doc_id"), self.references.drop("change").limit(0)
        )

    def drop_frequent_lines(
        self, docs: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove frequent lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

        The documents need not be in the index. A text that is null or loses all its lines becomes empty. Filters
        totalling up to ``broadcast_bytes`` are broadcast; otherwise the lines are shuffled by shard.
        """
        filter_bytes = self.filters.agg(2 * F.sum(size("slots"))).first()[0] or 0
        filters = (
            broadcast(self.filters)
            if filter_bytes <= broadcast_bytes
            else self.filters.hint("merge")
        )
        in_filter = (pmod("key_high", self.shards) == col("shard")) & may_contain(
            col("slots"), col("key_low")
        )
        candidates = stored(
            _extract_line_keys(select_keyed_text(docs)).join(
                filters, in_filter, "left_semi"
            )
        )
        frequent_keys = self._totals(candidates).filter(col("n_docs") >= self.min_docs)
        dropped_lines = skew_join(candidates, frequent_keys, _LINE_KEY, "left_semi")
        dropped_by_doc = stored(
            dropped_lines.groupBy(*ROW_KEY).agg(collect_set("number").alias("dropped"))
        )

        lines = split(coalesce("doc.text", lit("")), "\n")
        joined = join_doc_results(docs, dropped_by_doc).withColumns(
            {"lines": lines, "dropped": coalesce("dropped", array())}
        )
        retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        output_columns = {
            "text": array_join(
                transform(retained_indices, lambda i: col("lines")[i]), "\n"
            ),
            "n_lines": size("lines").cast("bigint"),
            "n_dropped": size("dropped").cast("bigint"),
        }
        return unpack_docs(joined, output_columns)

    def _replaced(self, doc_ids: DataFrame, new_refs: DataFrame) -> LineIndex:
        """Return a snapshot with all references of ``doc_ids`` replaced by ``new_refs``."""
        retractions = self.references.join(doc_ids, "doc_id", "left_semi").withColumn(
            "change", -col("change")
        )
        ref_deltas = stored(
            _sum_net_changes(
                new_refs.withColumn("change", lit(1).cast("bigint")).unionByName(
                    retractions
                )
            )
        )
        count_deltas = stored(_sum_net_changes(ref_deltas.drop("doc_id")))

        prev_count = zeroifnull("n_docs")
        crosses_threshold = (prev_count >= self.min_docs) != (
            prev_count + col("change") >= self.min_docs
        )
        crossing = count_deltas.join(
            self._totals(count_deltas), _LINE_KEY, "left"
        ).filter(crosses_threshold)
        index = replace(
            self,
            references=self.references.union(ref_deltas),
            counts=self.counts.union(count_deltas),
        )
        return replace(index, filters=index._filters_after(crossing))

    def _filters_after(self, crossing: DataFrame) -> DataFrame:
        """Insert and delete the keys that crossed the threshold. A shard that overflows is rebuilt from the counts."""

        def apply_changes(filters: DataFrame, changes: DataFrame) -> DataFrame:
            by_shard = changes.select(
                pmod("key_high", self.shards).cast("int").alias("shard"),
                "key_low",
                "change",
            )
            cogrouped = filters.groupBy("shard").cogroup(by_shard.groupBy("shard"))
            return cogrouped.applyInArrow(
                _update_shard_filter, _TABLE_SCHEMAS["filters"]
            )

        filters = stored(apply_changes(self.filters, crossing))
        full_shards = [
            row.shard for row in filters.filter(col("slots").isNull()).collect()
        ]
        if not full_shards:
            return filters
        key_counts = _sum_net_changes(
            self.counts.filter(pmod("key_high", self.shards).isin(full_shards))
        )
        rebuilt = apply_changes(
            filters.limit(0), key_counts.filter(col("change") >= self.min_docs)
        )
        return stored(filters.dropna().union(rebuilt))

    def _totals(self, keys: DataFrame) -> DataFrame:
        """Return the exact document frequency (``n_docs``) of each key, omitting keys with a count of zero."""
        matched_counts = self.counts.join(
            keys.select(*_LINE_KEY).distinct(), _LINE_KEY, "left_semi"
        )
        return _sum_net_changes(matched_counts).withColumnRenamed("change", "n_docs")


def dedupe_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, shards: int = NUM_SHARDS
) -> DataFrame:
    """Index ``docs`` and remove every occurrence of lines that appear in at least ``min_docs`` documents."""
    return (
        LineIndex.empty(docs.sparkSession, min_docs, shards)
        .insert(docs)
        .drop_frequent_lines(docs)
    )


def _sum_net_changes(changes: DataFrame) -> DataFrame:
    keys = [name for name in changes.columns if name != "change"]
    return (
        changes.groupBy(*keys)
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )


def _extract_line_keys(docs: DataFrame) -> DataFrame:
    return docs.mapInArrow(
        _hash_lines,
        "doc_id bigint, text_hash bigint, number int, key_high bigint, key_low bigint",
    )


def _hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the line number and key of each non-blank line. On bytes, ``lower`` and ``strip`` affect only ASCII."""
    for batch in split_batches(batches):
        row_indices, line_numbers, digests = [], [], []
        for row_idx, text in enumerate(
            batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            for line_number, line in enumerate((text or b"").lower().split(b"\n")):
                if key := line.strip():
                    row_indices.append(row_idx)
                    line_numbers.append(line_number)
                    digests.append(hashlib.sha256(key).digest())
        digest_parts = np.frombuffer(b"".join(digests), "<i8")
        row_keys = batch.select(ROW_KEY).take(pa.array(row_indices, pa.int32()))
        columns = [
            *row_keys.columns,
            pa.array(line_numbers, pa.int32()),
            digest_parts[0::4],
            digest_parts[1::4],
        ]
        yield pa.record_batch(columns, [*ROW_KEY, "number", *_LINE_KEY])


def _update_shard_filter(
    shard: tuple[pa.Scalar], current: pa.Table, crossing: pa.Table
) -> pa.Table:
    """Apply inserts and deletes to a shard's filter. Return null slots if the filter overflows."""
    keys = crossing["key_low"].to_numpy()
    is_insert = crossing["change"].to_numpy() > 0
    insert_keys = sorted(keys[is_insert].tolist())
    delete_keys = keys[~is_insert].tolist()
    if len(current):
        cuckoo = CuckooFilter(current["slots"][0].as_py())
        for key in delete_keys:
            cuckoo.delete(key)
        slots = cuckoo.slots if all(map(cuckoo.insert, insert_keys)) else None
    else:
        slots = CuckooFilter.holding(insert_keys).slots
    return pa.table(
        {
            "shard": pa.array(shard, pa.int32()),
            "slots": pa.array([slots], pa.list_(pa.int16())),
        }
    )
