"""Keeping documents that read like known good text, by importance resampling.

Two generative models over hashed runs of four bytes are counted: one of good
documents, one of the whole raw corpus.  A document's weight is the ratio of its
probabilities under the two.  Adding Gumbel noise to the logarithm of the weight and
keeping the k largest draws k documents without replacement in proportion to their
weights.  ``k`` is the number of documents on the good side of the weight that best
parts documents labelled good from those labelled bad.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldvisits.llm.components import checkpointed
from fieldvisits.llm.counts import corpus_counts
from fieldvisits.llm.tables import bounded_sample
from fieldvisits.llm.words import slices, text_bytes

GRAM = 4
SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
#: A document counts as this many runs at most, so that long texts don't outweigh all others.
MOST_GRAMS = 200
#: The good model and the cut use about this many labelled documents at most; the raw model uses all.
LABELLED_ROWS = 20_000
#: Log ratios are added as whole multiples of 1 / RATIO_STEPS, so that a sum does not depend on the
#: other texts of its batch.
RATIO_STEPS = 1 << 24
#: Bars of the histograms that find the k-th largest key.
BARS = 4096


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every run of GRAM bytes of each text, and each text's offsets."""
    data, bounds = text_bytes(texts)
    code = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for k in range(GRAM):
        code |= data[k : k + len(code)].astype(np.uint32) << np.uint32(8 * k)
    slots = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
    ends = np.maximum(bounds[1:] - GRAM + 1, bounds[:-1])  # runs do not reach into the next text
    inside = np.zeros(len(code) + 1, np.int8)
    np.add.at(inside, bounds[:-1][ends > bounds[:-1]], 1)
    np.add.at(inside, ends[ends > bounds[:-1]], -1)
    return slots[np.cumsum(inside[:-1], dtype=np.int8) > 0], np.concatenate([[0], np.cumsum(ends - bounds[:-1])])


def fit_ratio(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram slot under good and raw text.

    ``labels`` (doc_id, quality 0/1), small enough to be sent to every task, names good
    documents of ``docs`` (doc_id, text).  Without one all ratios are 0.
    """
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    marked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")

    def count(batch):
        sums = np.zeros((2, SLOTS), np.int64)
        for part in slices(batch):
            slots, bounds = _ngrams(part["text"])
            sums[0] += np.bincount(slots, minlength=SLOTS)
            good = part["good"].fill_null(False).to_numpy(zero_copy_only=False)
            sums[1] += np.bincount(slots[np.repeat(good, np.diff(bounds))], minlength=SLOTS)
        return sums.reshape(-1)

    raw, liked = corpus_counts(marked.select("text", "good"), count, 2 * SLOTS).reshape(2, SLOTS).astype(float)
    if not liked.any():
        return np.zeros(SLOTS)
    # The good model is smoothed towards the raw one, so that a rare slot says little.
    raw = (raw + 1) / (raw + 1).sum()
    liked = (liked + SLOTS * raw) / (liked.sum() + SLOTS)
    return np.log(liked / raw)


def log_weight(docs: DataFrame, ratio: np.ndarray) -> Column:
    """The log importance weight of ``docs``' text column; null and empty texts have 0."""
    table = docs.sparkSession.sparkContext.broadcast(np.round(ratio * RATIO_STEPS).astype(np.int64))

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(texts), 1024):
            part = texts.slice(start, 1024)
            slots, bounds = _ngrams(part)
            total, grams = np.diff(np.concatenate([[0], np.cumsum(table.value[slots])])[bounds]), np.diff(bounds)
            out.append(total / RATIO_STEPS * MOST_GRAMS / (grams + MOST_GRAMS))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return weigh(docs["text"])


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of the one column ``key``, found by ever finer histograms."""
    low, high, count = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if not count or k >= count:
        return float("-inf")
    if k <= 0:
        return float("inf")
    while low < high:
        width = (high - low) / BARS
        inside = keys.where(F.col("key").between(low, high))
        bar = F.least(F.floor((F.col("key") - low) / width), F.lit(BARS - 1)) if width > 0 else F.lit(0)
        bars = inside.groupBy(bar.alias("bar")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in sorted(bars.collect(), key=lambda r: -r["low"]):  # at most BARS rows
            if k <= row["n"]:
                break
            k -= row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high = row["low"], row["high"]
    return low


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight at and above which calling a document good makes the fewest errors."""
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    errors[1:-1][weights[1:] == weights[:-1]] = len(weights) + 1  # equal weights can't be parted
    at = int(np.argmin(errors))
    if at in (0, len(weights)):
        return float("-inf") if at == 0 else float("inf")
    return float((weights[at - 1] + weights[at]) / 2)


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) drawn by importance, with a column ``log_weight``.

    ``labels`` (doc_id, quality 0/1) covers some documents; rows with a null are left out.
    Without bad ones, or without labels, all rows are kept.  Noise depends on ``seed``, doc_id
    and text alone, so a rerun draws the same rows; equal rows are drawn together.  Empty and
    null texts have log weight 0.  All columns are kept; one called log_weight is replaced.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    known = checkpointed(bounded_sample(known, LABELLED_ROWS))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    noise = -F.log(-F.log(uniform))
    rows = docs.withColumn("log_weight", log_weight(docs, fit_ratio(docs, known)))
    keys = checkpointed(rows.select("doc_id", "log_weight", (F.col("log_weight") + noise).alias("key")))
    graded = keys.join(F.broadcast(known), "doc_id").select("log_weight", "quality").toPandas()  # about LABELLED_ROWS rows
    cut = best_cut(graded["log_weight"].to_numpy(float), graded["quality"].to_numpy() == 1)
    k = keys.where(F.col("log_weight") >= cut).count()
    return rows.where(F.col("log_weight") + noise >= kth_largest(keys.select("key"), k))
