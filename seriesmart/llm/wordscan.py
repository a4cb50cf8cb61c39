"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Words are hashed to 64 bits, so that windows, shingles and repeats
are found by sorting numbers instead of handling strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_LONG_SPAN = 4096
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finaliser of a public 64-bit hash)."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_WEIGHTS = mix(np.arange(_LONG_SPAN, dtype=np.uint64)) | np.uint64(1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each non-empty span of bytes; equal spans get equal hashes."""
    sizes = ends - starts
    out = np.zeros(len(starts), np.uint64)
    long = np.flatnonzero(sizes > _LONG_SPAN)
    for i in long:
        out[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    short = np.flatnonzero(sizes <= _LONG_SPAN)
    if len(short):
        s, n = starts[short], sizes[short]
        first = np.cumsum(n) - n
        at = np.arange(int(n.sum())) - np.repeat(first, n)
        terms = (data[np.repeat(s, n) + at].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[at]
        out[short] = mix(np.add.reduceat(terms, first), 1)
    return out


class Texts(NamedTuple):
    """Some rows of a batch: `rows` are their positions in it, text i is data[offsets[i]:offsets[i+1]]."""

    rows: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a batch's texts into slices of about `size` bytes; a longer text is a slice of its own.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        own = offsets[at:to + 1]
        yield Texts(np.arange(at, to), data[own[0]:own[-1]], own - own[0])
        at = to


def spans_of(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes within each text: starts, ends and the text's number."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    starts = np.flatnonzero(inside & (~before | edge[:n]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(texts.offsets, starts, "right") - 1


def runs(*keys: np.ndarray) -> np.ndarray:
    """Start positions of the runs of equal keys in sorted arrays."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(keys[0]), bool)
    new[0] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def sort_within(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Order by group (small numbers), then by value."""
    order = np.argsort(values)
    kind = np.uint16 if len(group) == 0 or group.max() < 65536 else np.int64
    return order[np.argsort(group[order].astype(kind), kind="stable")]
