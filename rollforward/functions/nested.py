"""Helpers for array and map columns that accumulate across snapshots.

Functions that merge ``old`` and ``new`` treat null as absent, since an outer join yields null for new or inactive keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_union,
    coalesce,
    concat,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def newest(old: Column, new: Column) -> Column:
    """Return ``new``, falling back to ``old`` if it is null."""
    return coalesce(new, old)


def append_items(old: Column, new: Column) -> Column:
    """Append the elements of ``new`` to ``old``."""
    return coalesce(concat(old, new), old, new)


def union_sorted(old: Column, new: Column) -> Column:
    """Return the ascending union of two arrays that are each already sorted and distinct."""
    return coalesce(sort_array(array_union(old, new)), old, new)


def merge_maps(old: Column, new: Column) -> Column:
    """Merge two maps, using the value from ``new`` for keys present in both."""
    old_only = map_filter(old, lambda key, _: ~map_contains_key(new, key))
    return (
        when(new.isNull(), old)
        .when(old.isNull(), new)
        .otherwise(map_concat(old_only, new))
    )


def set_array_element(array: Column, position: int, value: Column) -> Column:
    """Set the element at 1-based ``position`` to ``value``, padding with zeros if needed. A null value becomes 0."""
    zero = lit(0).cast("bigint")
    array = coalesce(array, F.array())
    padding = array_repeat(zero, position - 1 - size(array))
    suffix = F.slice(array, position + 1, size(array))
    return concat(
        F.slice(array, 1, position - 1), padding, F.array(coalesce(value, zero)), suffix
    )


def sorted_map_entries(mapping: Column, key: str, value: str) -> Column:
    """Convert a map to an array of ``(key, value)`` structs ordered by key, so it can be compared and sorted."""
    entries = sort_array(map_entries(mapping))
    return transform(
        entries,
        lambda entry: struct(entry["key"].alias(key), entry["value"].alias(value)),
    )


def array_sum(values: Column, dtype: str = "bigint") -> Column:
    """Sum an array's elements as ``dtype``, returning 0 for an empty array."""
    return aggregate(values, lit(0).cast(dtype), lambda acc, x: acc + x)
