"""Minimal perfect hashes that give every known term its own slot, in shards of bounded size.

A shard's terms fall into small buckets.  The largest buckets are placed first:
each gets the first shift that sends all its terms to free slots, and a bucket
of one term names its slot directly.  Every term is stored at its slot, so a
term that isn't known is recognised.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BUCKET_TERMS = 3
SHIFTS = 512


def digests(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each term."""
    both = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, terms)), np.uint64)
    return both[::2], both[1::2]


def spread(first: np.ndarray, second: np.ndarray, shift: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Where a shift sends terms with these hashes, from 0 to ``size``."""
    mixed = (first ^ (first >> np.uint64(31))) + shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * (second | np.uint64(1))
    return ((mixed ^ (mixed >> np.uint64(29))) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def place_terms(terms: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The terms of one shard in the order of their slots, and the shift of each bucket."""
    first, second = digests(terms)
    buckets = -(-len(terms) // BUCKET_TERMS)
    bucket = (first % np.uint64(buckets)).astype(np.int64)
    sizes = np.bincount(bucket, minlength=buckets)
    members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(sizes)[:-1])
    shifts, owner = np.zeros(buckets, np.int32), np.full(len(terms), -1)
    for number in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)].tolist():
        inside = members[number]
        if len(inside) == 1:
            break
        start = 0
        while True:
            tried = np.arange(start, start + SHIFTS)
            slots = np.sort(spread(first[inside][:, None], second[inside][:, None], tried, len(terms)), 0)
            works = (owner[slots] < 0).all(0) & (slots[1:] != slots[:-1]).all(0)
            if works.any():
                break
            start += SHIFTS
        shifts[number] = tried[works.argmax()]
        owner[spread(first[inside], second[inside], shifts[number : number + 1], len(terms))] = inside
    single = np.flatnonzero(sizes == 1)
    free = np.flatnonzero(owner < 0)
    shifts[single] = -free - 1
    owner[free] = [members[number][0] for number in single]
    return [terms[at] for at in owner], shifts


@dataclass
class TermSlots:
    """The known terms of one language; ``size`` is 0 for shards that are not held."""

    size: np.ndarray
    start: np.ndarray
    buckets: np.ndarray
    first_bucket: np.ndarray
    shifts: np.ndarray
    stored: pa.Array

    @classmethod
    def of(cls, shards: int, held: dict[int, tuple[list[bytes], np.ndarray]]) -> TermSlots:
        """Join placed shards, by number, of a language with ``shards`` in all."""
        size, buckets = np.zeros(shards, np.int64), np.ones(shards, np.int64)
        start, first_bucket = np.zeros(shards, np.int64), np.zeros(shards, np.int64)
        slots = places = 0
        for number, (terms, shifts) in held.items():
            size[number], buckets[number] = len(terms), len(shifts)
            start[number], first_bucket[number] = slots, places
            slots, places = slots + len(terms), places + len(shifts)
        stored = pa.concat_arrays([pa.array(terms, pa.large_binary()) for terms, _ in held.values()])
        return cls(size, start, buckets, first_bucket, np.concatenate([shifts for _, shifts in held.values()]), stored)

    def find(self, terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the known ones among ``terms``, with their places among the stored terms."""
        shard = np.fromiter(map(crc32, terms), np.int64, len(terms)) % len(self.size)
        at = np.flatnonzero(self.size[shard])
        shard, (first, second) = shard[at], (half[at] for half in digests(terms))
        bucket = (first % self.buckets[shard].astype(np.uint64)).astype(np.int64)
        shift = self.shifts[self.first_bucket[shard] + bucket].astype(np.int64)
        place = self.start[shard] + np.where(shift < 0, -shift - 1, spread(first, second, shift, self.size[shard]))
        asked = pa.array(terms, pa.large_binary()).take(pa.array(at))
        same = pc.equal(self.stored.take(pa.array(place)), asked).to_numpy(zero_copy_only=False)
        return at[same], place[same]

    def by_shard(self, places: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Places and their values as one row a shard: its number, the slots there, the values and their sum."""
        order = np.argsort(places)
        places, values = places[order], values[order]
        held = np.flatnonzero(self.size)
        held = held[np.argsort(self.start[held])]
        ends = np.searchsorted(places, np.append(self.start[held], len(self.stored)))
        slots = places - np.repeat(self.start[held], np.diff(ends))
        sums = np.diff(np.append(0, np.cumsum(values))[ends])
        lists = lambda numbers: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), numbers)
        columns = [pa.array(held), lists(pa.array(slots, pa.int32())), lists(pa.array(values)), pa.array(sums)]
        return pa.RecordBatch.from_arrays(columns, names=["shard", "slots", "uses", "total"])
