"""The Merkle manifest against a tree that is hashed level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fieldvisits.llm import merkle

SCHEMA = "lang string, doc_id long, text string, root string, tree string"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root over ``leaves`` and each leaf's siblings from the bottom up."""
    proofs, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for i, members in enumerate(groups):
            for member in members if i ^ 1 < len(leaves) else ():
                proofs[member].append(leaves[i ^ 1])
        leaves = [hashed(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
    return leaves[0], proofs


def expected(rows):
    """{doc_id, leaf: (subroot, root, digest of the siblings)} for rows (lang, doc_id, text)."""
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    langs = sorted({r[0] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    parts = {}
    for lang in langs:
        part = [(i, hashed(*map(value, (i, t)))) for x, i, t, *_ in rows if x == lang]
        part.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        parts[lang] = part, *tree([leaf for _, leaf in part])
    root, upper = tree([parts[lang][1] for lang in langs])
    return root, sorted(
        (str(i), leaf, subroot, hashed(*proof, *above))
        for (part, subroot, proofs), above in zip(parts.values(), upper)
        for (i, leaf), proof in zip(part, proofs)
    )


def manifest(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    docs = docs.withColumn("leaf", merkle.row_digest([F.col("doc_id"), F.col("text")]))
    found = merkle.build_manifest(docs, "leaf", group="lang", order=["doc_id"], carried=["text"], **options)
    return found.withColumns({"siblings": merkle.siblings_digest(F.col("proof")), "folded": merkle.fold(F.col("leaf"), F.col("proof"))})


@pytest.mark.parametrize("height", [1, 2, merkle.BLOCK_HEIGHT])
def test_equals_a_plain_tree(spark, height):
    rows = [(lang, i, f"tëxt {i}", "x", "x") for lang, count in ((None, 3), ("", 1), ("de", 9), ("en", 70), ("é", 2)) for i in range(count)]
    rows += [("en", None, None, "x", "x"), ("en", 5, "text 5", "x", "x"), ("en", 5, "text 5", "x", "x"), ("de", 1, "w " * 99_999, "x", "x")]
    found = manifest(spark, rows, block_height=height).collect()
    root, want = expected(rows)
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["siblings"]) for r in found) == want
    assert {(r["root"], r["folded"]) for r in found} == {(root, root)}


def test_changed_rows_do_not_fold_to_the_root(spark):
    found = manifest(spark, [("en", i, str(i), "x", "x") for i in range(20)])
    changed = found.select("root", merkle.fold(F.sha2("text", 256), F.col("proof")).alias("folded"))
    assert changed.where("folded = root").count() == 0


def test_one_row_and_no_row(spark):
    (row,) = manifest(spark, [("en", 1, "a", "x", "x")]).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded"] and row["siblings"] == hashed()
    assert manifest(spark, []).count() == 0


def test_nodes_of_half_height_subtrees_are_stored_together():
    for height in range(8):
        places = merkle.addresses(height)
        assert sorted(x for level in places for x in level.tolist()) == list(range(2 ** (height + 1) - 1))
        assert places[height].tolist() == [0]
    # 4 levels: the upper two, then four subtrees of two levels
    assert merkle.addresses(3)[2].tolist() == [1, 2] and merkle.addresses(3)[1].tolist() == [3, 6, 9, 12]
    assert merkle.addresses(3)[0].tolist() == [4, 5, 7, 8, 10, 11, 13, 14]
