"""Fingerprints against the exact similarity of shingle sets, on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from fieldvisits.llm import fingerprints

SCHEMA = "doc_id long, text string, other string, fingerprint string"


def shingle_set(text, size=fingerprints.SHINGLE_WORDS):
    words = text.lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_likeness_is_near_the_exact_similarity(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for i in range(300):
        base = [word() for _ in range(rng.choice([8, 40, 200, 900]))]
        cut = rng.randrange(len(base))
        rows.append((i, " ".join(base), " ".join(base[:cut] + [word() for _ in range(rng.randrange(len(base)))]), None))
    docs = fingerprints.fingerprint_documents(spark.createDataFrame(rows, SCHEMA).repartition(3))
    like = fingerprints.likeness(F.col("fingerprint"), fingerprints.fingerprint(F.col("other")))
    errors = []
    for row in docs.select("text", "other", like.alias("like")).collect():
        x, y = shingle_set(row["text"]), shingle_set(row["other"])
        errors.append(row["like"] - len(x & y) / len(x | y))
    assert abs(np.mean(errors)) < 0.01 and np.quantile(np.abs(errors), 0.95) < 0.08


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "One", "one two", "w " * 200_000, "same words here and there", "SAME\twords here and  there"]
    docs = spark.createDataFrame([(i, t, None, "old") for i, t in enumerate(texts)], SCHEMA)
    found = [bytes(row["fingerprint"]) for row in fingerprints.fingerprint_documents(docs).orderBy("doc_id").collect()]
    assert found[0] == found[1] == found[2] == b"" and found[3] == found[4] and found[7] == found[8]
    assert len(set(found)) == 5 and {len(x) for x in found[3:]} == {fingerprints.BINS * fingerprints.BITS // 8}
    pairs = spark.createDataFrame([(b"", b""), (found[3], b""), (found[3], found[3]), (None, found[3])], "x binary, y binary")
    assert [r[0] for r in pairs.select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()] == [1.0, 0.0, 1.0, 0.0]
    assert fingerprints.fingerprint_documents(docs.limit(0)).count() == 0


def test_empty_bins_agree_as_often_as_the_sets():
    rng = np.random.default_rng(5)
    agreed = []
    for _ in range(300):
        x = rng.integers(0, 1 << 63, 12, np.uint64) << np.uint64(1)
        y = np.concatenate([x[:8], rng.integers(0, 1 << 63, 4, np.uint64) << np.uint64(1)])
        agreed.append((fingerprints.smallest_in_bins(x) == fingerprints.smallest_in_bins(y)).mean())
    assert abs(np.mean(agreed) - 8 / 16) < 0.03
