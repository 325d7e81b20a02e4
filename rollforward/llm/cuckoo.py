"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014), updated in tasks and queried by Spark expressions.

The filter is an array of slots, four per bucket, where 0 marks an empty slot. A key's 15-bit fingerprint is stored in
one of two candidate buckets, each of which can be derived from the other and the fingerprint. Keys are 64-bit hashes.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftright, size

_BUCKET_SLOTS = 4
_NUM_FINGERPRINTS = 2**15 - 1
_HASH_MULTIPLIER = 0x5BD1E995
_MAX_EVICTIONS = 500


class CuckooFilter:
    """A probabilistic set with a false positive rate of about 1 in 4,000 and no false negatives."""

    def __init__(self, slots: list[int]) -> None:
        self.slots = slots
        self._mask = len(slots) // _BUCKET_SLOTS - 1
        self._choices = random.Random(0)

    @classmethod
    def holding(cls, keys: Sequence[int]) -> CuckooFilter:
        """Build a filter from distinct ``keys`` with a load factor of at most 50%, leaving room for later inserts."""
        n_buckets = 1 << (2 * len(keys) // _BUCKET_SLOTS).bit_length()
        while not all(
            map((cuckoo_filter := cls([0] * n_buckets * _BUCKET_SLOTS)).insert, keys)
        ):
            n_buckets *= 2
        return cuckoo_filter

    def insert(self, key: int) -> bool:
        """Insert a key, relocating fingerprints as needed. Return False if the filter is full and must be rebuilt."""
        fingerprint, bucket = self._place(key)
        if self._swap(bucket, 0, fingerprint):
            return True
        for _ in range(_MAX_EVICTIONS):
            bucket = self._other(bucket, fingerprint)
            if self._swap(bucket, 0, fingerprint):
                return True
            slot = bucket * _BUCKET_SLOTS + self._choices.randrange(_BUCKET_SLOTS)
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
        return False

    def delete(self, key: int) -> None:
        """Remove a previously inserted key."""
        fingerprint, bucket = self._place(key)
        if not (
            self._swap(bucket, fingerprint, 0)
            or self._swap(self._other(bucket, fingerprint), fingerprint, 0)
        ):
            raise KeyError(key)

    def _place(self, key: int) -> tuple[int, int]:
        return 1 + (key >> 32) % _NUM_FINGERPRINTS, key & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) & self._mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for slot in range(bucket * _BUCKET_SLOTS, (bucket + 1) * _BUCKET_SLOTS):
            if self.slots[slot] == old:
                self.slots[slot] = new
                return True
        return False


def may_contain(slots: Column, key: Column) -> Column:
    """Check whether the filter stored in ``slots`` contains the fingerprint of ``key``."""
    mask = (size(slots) / _BUCKET_SLOTS).cast("bigint") - 1
    fingerprint = 1 + pmod(shiftright(key, 32), lit(_NUM_FINGERPRINTS))
    buckets = [
        h.bitwiseAND(mask).cast("int")
        for h in (key, key.bitwiseXOR(fingerprint * _HASH_MULTIPLIER))
    ]
    candidates = (
        get(slots, bucket * _BUCKET_SLOTS + slot)
        for bucket in buckets
        for slot in range(_BUCKET_SLOTS)
    )
    return reduce(or_, (value == fingerprint for value in candidates))
