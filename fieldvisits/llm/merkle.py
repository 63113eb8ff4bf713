"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

The rows of each group are leaves in order.  BLOCK_HEIGHT levels of the tree are cut into
aligned blocks of at most 2**BLOCK_HEIGHT leaves, and each block is hashed by one task.  The
roots of the blocks are the leaves of the next, much smaller band of blocks, until each
group has a single root; the groups' roots are the leaves of a last tree.

Inside a block the nodes lie in van Emde Boas order: a subtree is cut at half its height,
the upper half is stored first and the lower subtrees one after the other behind it, each
by the same rule.  A walk from a leaf to the root then touches few stretches of memory,
whatever their size.  ``addresses`` computes where a node is; building a block and looking
up siblings both go through it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldvisits.llm.components import checkpointed
from fieldvisits.llm.ordering import group_name, numbered

BLOCK_HEIGHT = 12
_DIGEST = 32
#: A step of a proof: on which side the sibling is, and its digest.
_ALONE, _RIGHT, _LEFT = 0, 1, 2
_STEP = 1 + _DIGEST


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of the values of a row: each as its number of UTF-8 bytes, ':' and itself; null is '-'."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _join(digests: Sequence[bytes]) -> bytes:
    """The digest of several digests, written as hex one after the other."""
    return sha256("".join(x.hex() for x in digests).encode()).digest()


@lru_cache(maxsize=None)
def addresses(height: int) -> list[np.ndarray]:
    """Where the nodes of a complete tree with ``height`` levels above its leaves are stored.

    ``addresses(height)[level][i]`` is the place of the i-th node, level 0 being the leaves.
    """
    if height == 0:
        return [np.zeros(1, np.int64)]
    lower = (height + 1) // 2  # levels of the lower subtrees, their roots' own included
    top, bottom = addresses(height - lower), addresses(lower - 1)
    size, count = 2**lower - 1, 2 ** (height - lower + 1)
    starts = 2 ** (height - lower + 1) - 1 + size * np.arange(count)
    return [(starts[:, None] + places).reshape(-1) for places in bottom] + top


def build_block(leaves: Sequence[bytes], height: int | None = None) -> bytes:
    """The nodes of a block in storage order; its root comes first.  Places without a node are zero.

    A block with neighbours has the same ``height`` as they, any other only as many levels
    as lead to a single root.
    """
    height = (len(leaves) - 1).bit_length() if height is None else height
    places, nodes = addresses(height), [bytes(_DIGEST)] * (2 ** (height + 1) - 1)
    row = list(leaves)
    for level in range(height + 1):
        if level:
            row = [_join(row[i : i + 2]) for i in range(0, len(row), 2)]
        for place, digest in zip(places[level].tolist(), row):
            nodes[place] = digest
    return b"".join(nodes)


def block_proofs(nodes: bytes, leaves: int, above: bytes) -> list[bytes]:
    """For each leaf of a block the steps to the block's root, followed by the steps ``above`` it."""
    held = np.frombuffer(nodes, np.uint8).reshape(-1, _DIGEST)
    height = (len(held) + 1).bit_length() - 2
    steps = np.zeros((leaves, height, _STEP), np.uint8)
    place, width = np.arange(leaves), leaves
    for level in range(height):
        other = place ^ 1
        paired = other < width
        steps[:, level, 0] = np.where(paired, np.where(other > place, _RIGHT, _LEFT), _ALONE)
        steps[paired, level, 1:] = held[addresses(height)[level][other[paired]]]
        place, width = place >> 1, (width + 1) >> 1
    return [x.tobytes() + above for x in steps]


def _blocks(rows: DataFrame, height: int) -> DataFrame:
    """(tree, block, full, leaves, nodes): the blocks over ``rows`` (tree, place, digest, row)."""

    @F.arrow_udf("binary")
    def build(leaves: pa.Array, full: pa.Array) -> pa.Array:
        return pa.array([build_block(x, height if y else None) for x, y in zip((v.as_py() for v in leaves), full.to_pylist())], pa.binary())

    # A tree with leaves beyond its first block has neighbours for each of its blocks.
    wide = rows.groupBy("tree").agg((F.max("place") >= 1 << height).alias("full"))
    block = F.shiftright("place", height).alias("block")
    members = rows.groupBy("tree", block).agg(F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("leaves"))
    return checkpointed(members.join(wide, "tree").withColumn("nodes", build(F.col("leaves.digest"), F.col("full"))))


def _root(nodes: str = "nodes") -> Column:
    return F.substring(F.col(nodes), 1, _DIGEST)


def _bands(rows: DataFrame, height: int) -> list[DataFrame]:
    """The blocks of all trees, band by band from the leaves up."""
    bands = [_blocks(rows, height)]
    while not bands[-1].where("full").isEmpty():
        roots = bands[-1].where("full").select("tree", F.col("block").alias("place"), _root().alias("digest"), F.lit(None).cast("string").alias("row"))
        bands.append(_blocks(roots, height))
    return bands


def _roots(bands: Sequence[DataFrame]) -> DataFrame:
    """(tree, root) of every tree."""
    tops = [band.where("not full").select("tree", _root().alias("root")) for band in bands]
    out = tops[0]
    for top in tops[1:]:
        out = out.union(top)
    return out


def _proofs(bands: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """(row, subroot, proof, ...) for every leaf of the lowest band.

    ``above`` (tree, subroot, proof) has each tree's root and the steps that go on from there.
    """

    @F.arrow_udf("array<binary>")
    def steps(nodes: pa.Array, leaves: pa.Array, proof: pa.Array) -> pa.Array:
        rows = zip((x.as_py() for x in nodes), leaves.to_pylist(), (x.as_py() for x in proof))
        return pa.array([block_proofs(*row) for row in rows], pa.list_(pa.binary()))

    found = None
    for band in reversed(bands):
        known = band.where("not full").join(above, "tree")
        if found is not None:
            parents = found.select("tree", F.col("place").alias("block"), "subroot", "proof")
            known = known.unionByName(band.where("full").join(parents, ["tree", "block"]))
        known = known.withColumn("proofs", steps("nodes", F.size("leaves"), "proof"))
        each = F.arrays_zip(F.col("leaves.place").alias("place"), F.col("leaves.row").alias("row"), F.col("proofs").alias("proof"))
        found = known.select("tree", "subroot", F.explode(each).alias("leaf")).select("tree", "subroot", "leaf.*")
    return found


def build_manifest(rows: DataFrame, digest: str, group: str, order: Sequence[str], carried: Sequence[str] = (), block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """Hash all ``rows`` into one root and return a proof for each of them.

    The rows of each ``group`` (null is a group, the first) are leaves in the given ``order``,
    nulls first, and rows that are equal there by ``digest``, the hex digest of a row.  While
    a group has several nodes, every two consecutive ones are hashed into one, the last alone
    if their number is odd.  The groups' roots, in order of the group as text, are hashed in
    the same way.

    Returns the columns digest, ``order`` and ``carried`` with subroot and root (hex) and
    proof (binary; see ``fold`` and ``siblings``).  Repeated rows are a leaf each; an empty
    table gives no row.
    """
    kept = list(dict.fromkeys([digest, *order, *carried]))
    sorted_by = [F.col(c).alias(f"_by{i}") for i, c in enumerate(order)]
    leaves = rows.select(group_name(group).alias("tree"), F.unhex(digest).alias("digest"), F.struct(*kept).alias("row"), *sorted_by)
    # The digests are kept first, so that sorting does not hash the rows again.
    leaves = numbered(checkpointed(leaves), "tree", [*(f"_by{i}" for i in range(len(order))), "digest"])
    bands = _bands(leaves.select("tree", "place", "digest", "row"), block_height)

    subroots = _roots(bands)
    groups = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("root").alias("digest")), "tree", ["row"])
    upper = _bands(groups, block_height)
    root = _roots(upper).first()
    start = upper[-1].where("not full").select("tree", _root().alias("subroot"), F.lit(b"").alias("proof"))
    # Each group's root and its proof go to the few blocks of the group, not to its many rows.
    above = _proofs(upper, start).select(F.col("row").alias("tree"), "proof").join(subroots.withColumnRenamed("root", "subroot"), "tree")
    return _proofs(bands, checkpointed(above)).select("row.*", F.lower(F.hex("subroot")).alias("subroot"), F.lit(root and root["root"].hex()).cast("string").alias("root"), "proof")


def _steps(proof: bytes) -> list[tuple[int, bytes]]:
    return [(proof[i], proof[i + 1 : i + _STEP]) for i in range(0, len(proof), _STEP)]


def fold_proof(leaf: bytes, proof: bytes) -> bytes:
    """The root that a leaf and the siblings of its proof give."""
    for side, other in _steps(proof):
        leaf = _join([leaf] if side == _ALONE else [leaf, other] if side == _RIGHT else [other, leaf])
    return leaf


def fold(digest: Column, proof: Column) -> Column:
    """``fold_proof`` of hex digests; a row is unchanged when this is the root."""

    @F.arrow_udf("string")
    def run(digests: pa.Array, proofs: pa.Array) -> pa.Array:
        pairs = zip(digests.to_pylist(), (x.as_py() for x in proofs))
        return pa.array([None if x is None or y is None else fold_proof(bytes.fromhex(x), y).hex() for x, y in pairs], pa.string())

    return run(digest, proof)


def siblings_digest(proof: Column) -> Column:
    """SHA-256 (hex) of the siblings of a proof, from the leaf's to the root's."""

    @F.arrow_udf("string")
    def run(proofs: pa.Array) -> pa.Array:
        return pa.array([_join([x for side, x in _steps(proof.as_py()) if side != _ALONE]).hex() for proof in proofs], pa.string())

    return run(proof)
