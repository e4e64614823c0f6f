"""A cuckoo filter: a compact set of key fingerprints that supports deletion."""

from __future__ import annotations

import random
import struct
from array import array
from collections.abc import Collection

SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500


class CuckooFilter:
    """An approximate set whose keys must be uniformly distributed digests of at least 12 bytes.

    There are no false negatives, and the false positive rate is at most 1 in 8,000.
    """

    def __init__(self, table: bytes = bytes(2 * SLOTS_PER_BUCKET)) -> None:
        self._slots = array("H", table)
        self._mask = len(self._slots) // SLOTS_PER_BUCKET - 1

    @classmethod
    def holding(cls, keys: Collection[bytes]) -> CuckooFilter:
        """Build a filter from ``keys``, with spare capacity for at least a third more."""
        num_buckets = 1 << (len(keys) * 3 // (2 * SLOTS_PER_BUCKET)).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
            if all(cuckoo_filter.add(key) for key in keys):
                return cuckoo_filter
            num_buckets *= 2

    def __contains__(self, key: bytes) -> bool:
        bucket, fingerprint = self._locate(key)
        return self._find(bucket, fingerprint, fingerprint) is not None

    def add(self, key: bytes) -> bool:
        """Add a key. Return False if the filter is full and must be rebuilt with more capacity."""
        bucket, fingerprint = self._locate(key)
        rng = None
        for _ in range(_MAX_EVICTIONS):
            if (empty_slot := self._find(bucket, fingerprint, 0)) is not None:
                self._slots[empty_slot] = fingerprint
                return True
            rng = rng or random.Random(key)
            slot = bucket * SLOTS_PER_BUCKET + rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def remove(self, key: bytes) -> None:
        """Remove a previously added key."""
        bucket, fingerprint = self._locate(key)
        if (slot := self._find(bucket, fingerprint, fingerprint)) is None:
            raise KeyError(key)
        self._slots[slot] = 0

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def _locate(self, key: bytes) -> tuple[int, int]:
        """Return a key's primary bucket and nonzero fingerprint (0 marks an empty slot)."""
        bucket_hash, fingerprint_hash = struct.unpack_from("<QI", key)
        return bucket_hash & self._mask, fingerprint_hash % 0xFFFF + 1

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x9E3779B1 >> 8) & self._mask

    def _find(self, bucket: int, fingerprint: int, value: int) -> int | None:
        """Return a slot containing ``value`` in either of the fingerprint's buckets, or None."""
        for start in (
            bucket * SLOTS_PER_BUCKET,
            self._other(bucket, fingerprint) * SLOTS_PER_BUCKET,
        ):
            entries = self._slots[start : start + SLOTS_PER_BUCKET]
            if value in entries:
                return start + entries.index(value)
        return None
