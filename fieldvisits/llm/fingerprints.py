"""Short fingerprints of documents that tell how much of their wording two texts share.

Every word shingle is hashed once.  The upper part of the hash says into which of BINS
bins it falls, and each bin keeps its smallest hash.  An empty bin takes the value of
the first filled one in a random order of its own; that order is the same for all texts, so
two texts fill a bin alike as often as their shingle sets agree.  Only the lowest bits of
each value are stored, and the chance that those agree by accident is taken off again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldvisits.llm.words import shingles, words

#: Bins of a fingerprint (a power of two) and the bits that it stores for each.
BINS = 512
BITS = 4
SHINGLE_WORDS = 5
#: Texts whose shingles are held at once.
_ROWS = 256


def _probes(bins: int) -> np.ndarray:
    """For each bin, the rank of every bin in the order in which it looks for a filled one."""
    return np.random.default_rng(20_11).permuted(np.tile(np.arange(bins, dtype=np.uint16), (bins, 1)), axis=1)


_PROBES = _probes(BINS)


def smallest_in_bins(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each of BINS bins, empty bins filled from others; at least one hash is needed."""
    width = np.uint64(64 - (BINS - 1).bit_length())
    values = np.full(BINS, np.iinfo(np.uint64).max)
    np.minimum.at(values, (hashes >> width).astype(np.int64), hashes)
    filled = np.zeros(BINS, bool)
    filled[(hashes >> width).astype(np.int64)] = True
    full, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
    if len(empty):
        values[empty] = values[full[_PROBES[np.ix_(empty, full)].argmin(axis=1)]]
    return values


def _packed(values: np.ndarray) -> bytes:
    """The lowest BITS bits of each value."""
    bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8)).tobytes()


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column: BINS * BITS / 8 bytes, or none for a text without words.

    Null counts as empty.  A text with fewer than SHINGLE_WORDS words has its whole word
    sequence as its one shingle.  A-Z count as a-z.
    """

    @F.arrow_udf("binary")
    def make(texts: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(texts), _ROWS):
            found, bounds = shingles(words(texts.slice(start, _ROWS)), SHINGLE_WORDS)
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                out.append(_packed(smallest_in_bins(found[low:high])) if high > low else b"")
        return pa.array(out, pa.binary())

    return make(text)


def likeness(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity (0 to 1) of the shingles behind two fingerprints.

    Its standard error is about 0.03.  Texts without words are like each other and like no other.
    """
    chance = 2.0**-BITS

    @F.arrow_udf("double")
    def compare(x: pa.Array, y: pa.Array) -> pa.Array:
        out = np.zeros(len(x))
        sides = [np.array(side.fill_null(b"").to_pylist(), object) for side in (x, y)]
        equal = (sides[0] == sides[1]).astype(bool)
        both = np.flatnonzero((sides[0] != b"") & (sides[1] != b"") & ~equal)
        if len(both):
            bits = [np.unpackbits(np.frombuffer(b"".join(side[both]), np.uint8)).reshape(-1, BINS, BITS) for side in sides]
            same = (bits[0] == bits[1]).all(axis=2).mean(axis=1)
            out[both] = np.clip((same - chance) / (1 - chance), 0.0, 1.0)
        out[equal] = 1.0
        return pa.array(out)

    return compare(one, other)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with a column ``fingerprint``; one of that name is replaced.

    Repeated rows each get theirs, and equal texts get equal ones.
    """
    return docs.withColumn("fingerprint", fingerprint(docs["text"]))
