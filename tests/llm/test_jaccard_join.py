"""The Jaccard join against a comparison of all pairs."""

import random
import re

from fieldvisits.llm.jaccard_join import similar_documents
from fieldvisits.llm.tables import likely_rows

SCHEMA = "lang string, doc_id long, text string, node long, component_id string"


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def all_pairs(rows, percent, size):
    sets = [shingle_set(text, size) for _, text in rows]
    group = [i for i, _ in rows]
    changed = True
    links = [
        (i, j)
        for i in range(len(rows))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return sorted((i, len(s), g) for (i, _), s, g in zip(rows, sets, group))


def run(spark, rows, **options):
    docs = spark.createDataFrame([("en", i, text, 1, "x") for i, text in rows], SCHEMA).repartition(5)
    return sorted(map(tuple, similar_documents(docs, **options).collect()))


def made_up_texts():
    """Invented texts: families of edited copies, shared passages, short and odd texts."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(60))
    texts = []
    for family in range(12):
        base = [word() for _ in range(rng.choice([6, 20, 60, 200]))]
        for copy in range(rng.choice([2, 5, 12])):
            edited = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                edited[rng.randrange(len(edited))] = word()
            texts.append(" ".join(edited) + (" " + passage if family % 3 == 0 else ""))
    texts += [texts[0].upper(), texts[0].replace(" ", "\n\t"), "", None, "  \n", "one", "One", "one two three", "one two three"]
    texts += ["a b c d", "a b c d", "x" * 30_000, "x" * 30_000 + " y", "w " * 5_000]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_equals_all_pairs(spark):
    rows = made_up_texts()
    for percent, size in ((85, 4), (80, 5), (60, 3)):
        assert run(spark, rows, percent=percent, shingle_words=size) == all_pairs(rows, percent, size)


def test_equal_parts_of_different_hashes_link_nothing(spark):
    rng = random.Random(29)
    base = [f"w{i}" for i in range(300)]
    edited = [[f"{k}x{i}" if rng.random() < share else w for i, w in enumerate(base)] for k, share in enumerate([0.02, 0.03, 0.04, 0.05] * 8)]
    rows = list(enumerate(" ".join(x) for x in edited))
    want = all_pairs(rows, 70, 4)
    assert 1 < len({group for *_, group in want}) < len(rows)
    for bits in (12, 16, 32):
        assert run(spark, rows, percent=70, shingle_words=4, first_bits=bits) == want


def test_empty_table_and_repeated_ids(spark):
    assert run(spark, []) == []
    long = " ".join(map(str, range(100)))
    got = run(spark, [(3, long), (3, "other words"), (1, long + " end"), (2, None)], percent=80)
    assert got == [(1, 97, 1), (2, 0, 2), (3, 1, 3), (3, 96, 1)]


def test_likely_rows_keep_every_key(spark):
    rows = spark.range(20_000).selectExpr("if(id % 1000 = 7, null, id) AS doc_id", "id AS place")
    keys = rows.where("place % 100 = 7").select("doc_id")
    kept = {r["place"] for r in likely_rows(rows, keys, "doc_id").collect()}
    assert {i for i in range(20_000) if i % 100 == 7} <= kept
    assert len(kept) < 300
    assert likely_rows(rows, keys.limit(0), "doc_id").count() == 0
