"""URL allow and block rules, matched with a Bloom filter cascade to avoid joins, shuffles and Python UDFs.

Each URL is expanded into every candidate rule that could match it, such as ``block example.net/en/``. The candidate
keys of all pages form the cascade's universe, and the configured rules form its member set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
)

from rollforward.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    BloomCascade,
    build_cascades,
)
from rollforward.llm.rows import stored, unpack_docs

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule``, and the ``verdict``.

    ``rules`` has an ``action`` (allow or block), a ``host`` and a ``path``. A rule matches its host and all subdomains
    if its path is a prefix of the URL's path; a null path is treated as empty and matches any path. The longest rule
    takes precedence, with ties broken by longer host, then block over allow. If no rule matches, ``rule`` is null and
    the verdict is ``default``. Rules with no host or an unknown action are ignored.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to the next ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. Every row is evaluated,
    including duplicates. ``pages`` is scanned again to produce the result, so it must not change between reads.

    Each query plan holds at most ``max_bytes`` of filters. Larger rule sets are split across multiple cascades that
    are applied in sequence, materializing the pages and their best match so far to shared storage between passes.
    """
    rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        "action",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    # Safe to collect: at most one entry per distinct host label count and path length.
    depths, lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()

    url = coalesce("url", lit(""))
    parsed = pages.select(
        struct("*").alias("doc"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    candidates = _candidate_rules(sorted(depths), sorted(lengths))
    universe = parsed.select(explode(transform(candidates, _key)))
    cascades = build_cascades(rules.select(_key(struct("*"))), universe, max_bytes)

    def find_best_match(cascade: BloomCascade) -> Column:
        return array_max(
            F.filter(candidates, lambda rule: cascade.contains(_key(rule)))
        )

    evaluated = parsed.withColumn("winner", find_best_match(next(cascades)))
    for cascade in cascades:
        evaluated = stored(evaluated).withColumn(
            "winner", greatest("winner", find_best_match(cascade))
        )
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": concat("winner.host", "winner.path"),
        "verdict": coalesce("winner.action", lit(default)),
    }
    return unpack_docs(evaluated, output_columns)


def _candidate_rules(depths: Sequence[int], lengths: Sequence[int]) -> Column:
    """Build a URL's candidate rules for the given host depths and path lengths, as structs that sort by precedence."""

    def build_rule_pair(host: Column, path: Column) -> Column:
        fields = [
            (F.length(host) + F.length(path)).alias("length"),
            F.length(host).alias("host_length"),
        ]
        fields += [host.alias("host"), path.alias("path")]
        return array(
            *(struct(*fields, lit(action).alias("action")) for action in (ALLOW, BLOCK))
        )

    hosts = transform(
        _int_array_literal(depths),
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    paths = array_distinct(
        transform(_int_array_literal(lengths), lambda length: left("path", length))
    )
    rules_by_host = transform(
        array_distinct(hosts),
        lambda host: flatten(
            transform(paths, lambda path: build_rule_pair(host, path))
        ),
    )
    return flatten(rules_by_host)


def _key(rule: Column) -> Column:
    """Build a rule's lookup key. Keys are unique because the ``?`` delimiter never appears in a URL's host or path."""
    return concat_ws("?", rule["action"], rule["host"], rule["path"])


def _int_array_literal(values: Sequence[int]) -> Column:
    return lit(list(values)).cast("array<int>")


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
