"""Compact sorted sequences on disk, read through memory maps.

``MonotoneSequence`` is the Elias-Fano form of a rising sequence of counts:
value i is stored as a set bit at place ``value + i``, and reading it back
means finding the i-th set bit.  ``HashSet`` uses one for sorted hashes: the
leading part of a hash, scaled to the number of entries, is its bucket, the
sequence says where each bucket begins, and 32 more bits tell the entries of
a bucket apart.  All reads are vectorised over many queries.
"""

from __future__ import annotations

import json
import os
import uuid

import numpy as np

_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays to one file, which appears under its name only when whole."""
    at, places = 0, {}
    for name, array in arrays.items():
        places[name] = (str(array.dtype), len(array), at)
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(places).encode()
    temporary = f"{path}.{uuid.uuid4().hex}"
    with open(temporary, "wb") as out:
        out.write(len(head).to_bytes(8, "little") + head + b" " * (-len(head) % 8))
        for array in arrays.values():
            out.write(array.tobytes() + bytes(-array.nbytes % 8))
    os.replace(temporary, path)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of such a file, memory-mapped."""
    data = np.memmap(path, np.uint8, "r")
    size = int.from_bytes(data[:8].tobytes(), "little")
    body = 8 + -(-size // 8) * 8
    places = json.loads(data[8 : 8 + size].tobytes())
    return {
        name: np.frombuffer(data, dtype, length, body + at) if length else np.zeros(0, dtype)
        for name, (dtype, length, at) in places.items()
    }


class MonotoneSequence:
    """A non-decreasing sequence of counts from 0 on."""

    def __init__(self, bits: np.ndarray, ranks: np.ndarray):
        self.bits, self.ranks = bits, ranks

    @staticmethod
    def arrays(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        places = values.astype(np.int64) + np.arange(len(values))
        flags = np.zeros((int(places[-1]) // 64 + 1) * 64 if len(places) else 0, np.uint8)
        flags[places] = 1
        bits = np.packbits(flags, bitorder="little").view(np.uint64)
        ranks = np.cumsum(np.bitwise_count(bits), dtype=np.uint64) - np.bitwise_count(bits)
        return {f"{name}_bits": bits, f"{name}_ranks": ranks.astype(np.uint32)}

    @classmethod
    def of(cls, arrays: dict[str, np.ndarray], name: str) -> MonotoneSequence:
        return cls(arrays[f"{name}_bits"], arrays[f"{name}_ranks"])

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``."""
        word = np.searchsorted(self.ranks, index.astype(np.uint32), "right") - 1
        left = (index - self.ranks[word]).astype(np.uint64)
        bits, place = self.bits[word], np.zeros(len(index), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.uint64)
            beyond = left >= ones
            left -= ones * beyond
            shift = np.uint64(width) * beyond
            place += shift
            bits = bits >> shift
        return word * 64 + place.astype(np.int64) - index


def scaled(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Hashes as fixed-point numbers from 0 to ``sizes``, 32 bits behind the
    point.  Keeps their order."""
    sizes = np.uint64(sizes) if np.isscalar(sizes) else sizes.astype(np.uint64)
    return (hashes >> _32) * sizes + (((hashes & _LOW) * sizes) >> _32)


class HashSet:
    """Sorted fixed-point places (see ``scaled``) spread evenly over buckets."""

    def __init__(self, ends: MonotoneSequence, rest: np.ndarray):
        self.ends, self.rest = ends, rest

    @staticmethod
    def arrays(places: np.ndarray, name: str) -> dict[str, np.ndarray]:
        held = np.bincount((places >> _32).astype(np.int64), minlength=len(places))
        return {**MonotoneSequence.arrays(np.concatenate([[0], np.cumsum(held)]), name), f"{name}_rest": (places & _LOW).astype(np.uint32)}

    @classmethod
    def of(cls, arrays: dict[str, np.ndarray], name: str) -> HashSet:
        return cls(MonotoneSequence.of(arrays, name), arrays[f"{name}_rest"])

    def find(self, places: np.ndarray) -> np.ndarray:
        """The index of each place, -1 where it is absent."""
        found = np.full(len(places), -1, np.int64)
        if not len(self.rest):
            return found
        bucket, rest = (places >> _32).astype(np.int64), (places & _LOW).astype(np.uint32)
        at, end, query = self.ends.get(bucket), self.ends.get(bucket + 1), np.arange(len(places))
        while len(query):
            inside = at < end
            at, end, query = at[inside], end[inside], query[inside]
            same = self.rest[at] == rest[query]
            found[query[same]] = at[same]
            at, end, query = at[~same] + 1, end[~same], query[~same]
        return found
