"""Exact Jaccard similarity self-join on word shingle sets, using prefix trees (tries).

1. Documents with identical sets form an equivalence class with a single representative.
2. Similar sets share several prefix shingles under the global ordering. Each such shingle maps to a *cell*, a
   candidate group keyed by the smallest class with that shingle in its prefix. Near-duplicates therefore land in a
   few cells rather than one per shingle.
3. Each cell is partitioned into blocks of bounded size. A task indexes one block in a trie and probes it with
   another; this pair of blocks is a *tile*.

No step loses a matching pair, and pairs are generated only inside the tries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rollforward.llm.rows import ROW_KEY, join_doc_results, select_keyed_text, stored
from rollforward.llm.set_trie import SetTrie
from rollforward.llm.shingles import compute_frequency_levels, build_sorted_shingle_sets
from rollforward.llm.words import split_batches
from rollforward.operators.graphs import connected_components
from rollforward.operators.joins import skew_join

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_SHINGLES = 1 << 17

# Minimum block capacity charged to each set, which bounds the number of sets per block.
_MIN_WEIGHT = 256
_BLOCKS_PER_PARENT = 64
_SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, needed bigint, prefix array<bigint>"
_TILE_KEY = ["cell", "block", "probe_block"]


class JaccardJoin:
    """Self-join that matches documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    A text that is null or has no words has an empty set and matches nothing. Each row is compared using its own
    text, even if its id is null or duplicated. Null ids are ignored when choosing the smallest id in a group.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_PERCENT,
        block_shingles: int = BLOCK_SHINGLES,
    ) -> None:
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )
        self._percent = percent
        self._block_shingles = block_shingles
        levels = docs.sparkSession.sparkContext.broadcast(
            compute_frequency_levels(docs, shingle_words)
        )

        to_signatures = partial(
            _compute_signatures,
            shingle_words=shingle_words,
            levels=levels,
            percent=percent,
        )
        signatures = select_keyed_text(docs).mapInArrow(
            to_signatures, _SIGNATURE_SCHEMA
        )
        numbered_signatures = stored(
            signatures.withColumn("row", monotonically_increasing_id())
        )
        self._rows = numbered_signatures.drop("needed", "prefix")
        self._classes = stored(_classes(numbered_signatures))
        self._members = stored(self._in_blocks(_assign_cells(self._classes)))
        candidates = self._classes.join(self._members, "node", "left_semi").select(
            *ROW_KEY, "node"
        )
        texts = (
            join_doc_results(docs.select("doc_id", "text"), candidates)
            .dropna(subset="node")
            .dropDuplicates(["row_key"])
        )
        to_sets = partial(_sets, shingle_words=shingle_words, levels=levels)
        self._sets = stored(
            texts.select("node", "doc.text").mapInArrow(
                to_sets, "node bigint, shingles binary"
            )
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same non-empty set."""
        rows = skew_join(
            self._rows,
            self._classes.selectExpr("digest", "doc_id AS class_id"),
            ["digest"],
            "left",
        )
        return rows.select(
            "doc_id", "n_shingles", coalesce("class_id", "doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar class pairs (``left_id <= right_id``) with their ``intersection`` and ``union`` sizes.

        The output is quadratic in the size of each near-duplicate group. ``components`` avoids enumerating it.
        """
        tiles = self._tiles_against_all(self._members.withColumn("probes", lit(True)))
        pairs = self._compared(
            tiles,
            _build_similarity_edges,
            "node bigint, other bigint, intersection bigint, union bigint",
        ).distinct()
        for endpoint in ("node", "other"):
            pairs = skew_join(
                pairs,
                self._classes.select("node", "doc_id").toDF(endpoint, f"{endpoint}_id"),
                [endpoint],
            )
        sorted_ids = array_sort(array("node_id", "other_id"))
        return pairs.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "intersection",
            "union",
        )

    def components(self) -> DataFrame:
        """Return each row's row key, ``n_shingles``, ``class_id``, ``component_id`` and ``kept``.

        ``component_id`` is the smallest id in the connected component. Exactly one row per component is ``kept``.

        The first pass compares each block with itself and one other block and emits only a spanning forest, which
        connects large near-duplicate groups in linear time. The second pass compares the sets outside their cell's
        largest component with the whole cell, so only pairs that are already connected are skipped.
        """
        build_forest = partial(
            self._compared,
            report=_build_spanning_forest,
            schema="node bigint, other bigint",
        )
        initial_components = stored(
            connected_components(build_forest(self._tiles_along_a_tree()))
        )
        remaining_edges = build_forest(
            self._tiles_against_all(stored(self._with_strays(initial_components)))
        )
        partly_mapped_edges = _join_components(
            remaining_edges, initial_components
        ).selectExpr("other AS node", "component AS other")
        merged_components = connected_components(
            _join_components(partly_mapped_edges, initial_components).select(
                "component", "other"
            )
        )

        classes = _join_components(
            self._classes.select(
                "digest", "node", _representative_sort_key("node").alias("class")
            ),
            initial_components,
        )
        classes = _join_components(
            classes.drop("node").withColumnRenamed("component", "node"),
            merged_components,
        )
        classes = skew_join(
            classes,
            classes.groupBy("component").agg(F.min("class").alias("first")),
            ["component"],
        )
        return skew_join(self._rows, classes, ["digest"], "left").select(
            *ROW_KEY,
            "n_shingles",
            coalesce("class.doc_id", "doc_id").alias("class_id"),
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            (col("row") == coalesce("first.node", "row")).alias("kept"),
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each cell's members into ``n_blocks`` blocks, dropping single-member cells."""
        cell_sizes = members.groupBy("cell").agg(
            self._blocks_for(lit(True)).alias("n_blocks"), count("*").alias("n")
        )
        candidates = skew_join(members, cell_sizes.filter("n > 1").drop("n"), ["cell"])
        return candidates.withColumn("block", pmod(xxhash64("node"), "n_blocks"))

    def _blocks_for(self, condition: Column) -> Column:
        weight = least(
            greatest("n_shingles", lit(_MIN_WEIGHT)), lit(self._block_shingles)
        )
        return ceil(F.sum(when(condition, weight)) / self._block_shingles)

    def _tiles_along_a_tree(self) -> DataFrame:
        """Build tiles in which each block probes itself and its children, using heap indexing within each cell."""
        first_child = col("block") * _BLOCKS_PER_PARENT + 1
        last_child = least(first_child + _BLOCKS_PER_PARENT, col("n_blocks")) - 1
        child = explode(
            when(first_child <= last_child, sequence(first_child, last_child))
        )
        self_probes = self._members.withColumn("stores", lit(True))
        child_probes = self._members.withColumn("block", child).withColumn(
            "stores", lit(False)
        )
        return self_probes.unionByName(child_probes).withColumns(
            {"probe_block": lit(0), "probes": lit(True)}
        )

    def _tiles_against_all(self, members: DataFrame) -> DataFrame:
        """Partition the members flagged as ``probes`` into probe blocks and pair each with every block in its cell."""
        probe_block_counts = (
            members.groupBy("cell")
            .agg(self._blocks_for(col("probes")).alias("n_probe_blocks"))
            .dropna()
        )
        members = skew_join(members, probe_block_counts, ["cell"])
        build_side = members.withColumn(
            "probe_block", explode(sequence(lit(0), col("n_probe_blocks") - 1))
        )
        probe_side = members.filter("probes").withColumn(
            "block", explode(sequence(lit(0), col("n_blocks") - 1))
        )
        return build_side.withColumns(
            {"stores": lit(True), "probes": lit(False)}
        ).unionByName(
            probe_side.withColumns(
                {
                    "stores": lit(False),
                    "probe_block": pmod(xxhash64("node"), "n_probe_blocks"),
                }
            )
        )

    def _with_strays(self, components: DataFrame) -> DataFrame:
        """Return members of multi-block cells, flagging those outside the cell's largest component as ``probes``."""
        members = _join_components(self._members.filter("n_blocks > 1"), components)
        component_sizes = members.groupBy("cell", "component").count()
        largest = component_sizes.groupBy("cell").agg(
            F.max(struct("count", "component"))["component"].alias("largest")
        )
        return skew_join(members, largest, ["cell"]).withColumn(
            "probes", col("component") != col("largest")
        )

    def _compared(
        self, tiles: DataFrame, report: Callable[[pa.Table, int], pa.Table], schema: str
    ) -> DataFrame:
        tiles_with_sets = skew_join(
            tiles.select(*_TILE_KEY, "node", "stores", "probes"), self._sets, ["node"]
        )
        percent = self._percent
        return tiles_with_sets.groupBy(*_TILE_KEY).applyInArrow(
            lambda tile: report(tile, percent), schema
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate group, unchanged. Texts without words are all kept."""
    components = JaccardJoin(docs, shingle_words, percent).components()
    kept_keys = stored(components.filter("kept").select(*ROW_KEY, "kept").distinct())
    return (
        join_doc_results(docs, kept_keys)
        .filter("kept")
        .dropDuplicates(["row_key"])
        .select("doc.*")
    )


def _representative_sort_key(row_id_col: str) -> Column:
    """Build a struct sort key whose minimum identifies a group's representative row."""
    return struct(
        col("doc_id").isNull().alias("unnamed"), *ROW_KEY, col(row_id_col).alias("node")
    )


def _classes(signatures: DataFrame) -> DataFrame:
    """Return the representative row's signature for each distinct non-empty set, with its row id as ``node``."""
    signature_aggs = [
        first(name).alias(name) for name in ("n_shingles", "needed", "prefix")
    ]
    classes = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(_representative_sort_key("row")).alias("first"), *signature_aggs)
    )
    return classes.select("*", "first.*").drop("first", "unnamed")


def _assign_cells(classes: DataFrame) -> DataFrame:
    """Assign sets to cells so that any two similar sets share at least one cell.

    The prefixes of similar sets share at least ``needed`` shingles, so a set with fewer shared shingles has no match.
    Each set can also skip cells that together account for fewer than half that many, which prunes chance overlaps.
    """
    postings = classes.select(
        "node", "n_shingles", "needed", explode("prefix").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("cell"), count("*").alias("holders")
    )
    shared_shingles = stored(shingle_stats.filter("holders > 1").drop("holders"))
    cell_counts = (
        skew_join(postings, shared_shingles, ["shingle"])
        .groupBy("node", "n_shingles", "needed", "cell")
        .count()
    )

    node_window = Window.partitionBy("node")
    cumulative_window = node_window.orderBy("count", desc("cell"))
    is_candidate = F.sum("count").over(node_window) >= col("needed")
    is_required = is_candidate & (
        2 * F.sum("count").over(cumulative_window) >= col("needed")
    )
    return (
        cell_counts.withColumn("required", is_required)
        .filter("required")
        .select("cell", "node", "n_shingles")
    )


def _join_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return skew_join(df, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch],
    shingle_words: int,
    levels: Broadcast,
    percent: int,
) -> Iterator[pa.RecordBatch]:
    """Compute each set's size, digest, prefix and minimum prefix overlap with any similar set.

    At most ``size - min_overlap`` of a set's shingles are missing from a similar set. A prefix k shingles longer than
    that contains the first k common shingles (Wang, Li and Feng, "Can we beat the prefix filtering?").
    """

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-percent * sizes // 100)

    def prefix_margin(sizes: np.ndarray) -> np.ndarray:
        return 1 + min_overlap(sizes) // 12

    for batch in split_batches(batches):
        sets = build_sorted_shingle_sets(batch["text"], shingle_words, levels.value)
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = sizes - min_overlap(sizes) + prefix_margin(sizes)
        signatures = {
            "n_shingles": sizes,
            "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "needed": prefix_margin(min_overlap(sizes)),
            "prefix": pa.array(
                [shingles[:length] for shingles, length in zip(sets, prefix_lengths)],
                pa.list_(pa.int64()),
            ),
        }
        yield pa.record_batch({name: batch[name] for name in ROW_KEY} | signatures)


def _sets(
    batches: Iterable[pa.RecordBatch], shingle_words: int, levels: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = build_sorted_shingle_sets(batch["text"], shingle_words, levels.value)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": [shingles.tobytes() for shingles in sets],
            }
        )


def _find_tile_matches(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each build-side row of the tile with its matching probe rows and their intersection and union sizes."""
    sets = [
        np.frombuffer(shingles, np.int64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    build_rows, probe_rows = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("stores", "probes")
    )
    if len(build_rows):
        trie = SetTrie([sets[row] for row in build_rows])
        for build_index, probe_indices, overlaps in trie.matches(
            [sets[row] for row in probe_rows], percent
        ):
            row, matched_rows = build_rows[build_index], probe_rows[probe_indices]
            yield row, matched_rows, overlaps, sizes[row] + sizes[
                matched_rows
            ] - overlaps


def _build_similarity_edges(tile: pa.Table, percent: int) -> pa.Table:
    nodes = tile["node"].to_numpy()
    edge_chunks = [np.empty((4, 0), np.int64)]
    for row, matched_rows, overlaps, unions in _find_tile_matches(tile, percent):
        edges = np.stack(
            [
                np.full(len(matched_rows), nodes[row]),
                nodes[matched_rows],
                overlaps,
                unions,
            ]
        )
        edge_chunks.append(edges[:, nodes[matched_rows] > nodes[row]])
    return pa.table(
        list(np.concatenate(edge_chunks, axis=1)),
        ["node", "other", "intersection", "union"],
    )


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Return an edge from each non-root node to the smallest node in its connected component within the tile."""
    nodes, row_to_node = np.unique(tile["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for row, matched_rows, _, _ in _find_tile_matches(tile, percent):
        merge_mask = np.zeros(len(nodes), bool)
        merge_mask[roots[row_to_node[matched_rows]]] = merge_mask[
            roots[row_to_node[row]]
        ] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    has_parent = nodes != nodes[roots]
    return pa.table({"node": nodes[has_parent], "other": nodes[roots][has_parent]})
