"""Words and word shingles of whole Arrow text columns, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Words and shingles are
identified by 64-bit hashes that are the same in every process.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    """One random-looking 64-bit value per byte; A-Z share those of a-z."""
    values = mix(np.arange(256, dtype=np.uint64), 1)
    values[65:91] = values[97:123]
    return values


_BYTES = _byte_values()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return run(_BASE), run(_INVERSE)


class Words(NamedTuple):
    """``hashes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``;
    ``starts`` and ``ends`` are byte positions inside its UTF-8 form."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _segments(space: np.ndarray, bounds: np.ndarray):
    """Ranges of about SEGMENT_BYTES that cut no word."""
    start, total = 0, len(space)
    while start < total:
        end = min(start + SEGMENT_BYTES, total)
        if end < total:
            gaps = np.flatnonzero(space[start:end])
            edge = bounds[np.searchsorted(bounds, end, "right") - 1]
            last = max(start + gaps[-1] + 1 if len(gaps) else 0, edge)
            if last <= start:  # one word fills the segment: go on to its end
                after = np.flatnonzero(space[end:])
                last = min(end + after[0] if len(after) else total, bounds[np.searchsorted(bounds, end, "right")])
            end = int(last)
        yield start, end
        start = end


def words(texts: pa.Array) -> Words:
    """Hash every word of every text, whatever the texts' lengths."""
    data, bounds = text_bytes(texts)
    space = _SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    inside = ~space
    before = np.empty(len(data), bool)
    before[:1] = True
    before[1:] = space[:-1]
    starts = np.flatnonzero(inside & (before | first[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = True
    after[:-1] = space[1:]
    ends = np.flatnonzero(inside & (after | first[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    for low, high in _segments(space, bounds):
        power, inverse = _powers(max(SEGMENT_BYTES, high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTES[data[low:high]] * power[: high - low], out=sums[1:])
        i, j = np.searchsorted(starts, [low, high])
        at = starts[i:j] - low
        hashes[i:j] = (sums[ends[i:j] - low] - sums[at]) * inverse[at]
    offsets = np.searchsorted(starts, bounds)
    home = np.repeat(bounds[:-1], np.diff(offsets))
    return Words(mix(hashes), offsets, starts - home, ends - home)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and each text's offsets.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, offsets = found.hashes, found.offsets
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(offsets[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, size), made)
    out = mix(length.astype(np.uint64), 2)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        word = padded[at + k]
        if k:
            word = np.where(k < length, word, np.uint64(0))
        out = out * np.uint64(_BASE) + word
    return mix(out), bounds


def runs(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` values; equal runs have equal hashes, wherever they are."""
    count = max(0, len(values) - size + 1)
    power, inverse = _powers(max(SEGMENT_BYTES, 1 << len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[size : size + count] - sums[:count]) * inverse[:count], 10)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and each text's offsets."""
    found, bounds = shingles(words(texts), size)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[low:high].sort()
    fresh = np.ones(len(found) + 1, bool)
    fresh[1:-1] = found[1:] != found[:-1]
    fresh[bounds] = True
    fresh = fresh[:-1]
    return found[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def slices(batch: pa.RecordBatch, rows: int = 1024):
    """A batch in parts of at most ``rows`` rows, to bound the arrays made from it."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
