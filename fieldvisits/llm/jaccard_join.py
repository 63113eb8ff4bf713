"""Groups of documents whose word shingles overlap: an exact Jaccard join.

Finding all documents that share at least T shingles with a given one is a
T-occurrence search over inverted lists.  The T - 1 longest lists of a document
can be set aside: a partner must still appear in one of the remaining short
lists.  So each document files itself only under its rarest shingles, Spark
sorts and merges those short lists, and the documents met there are probed by
binary search in the long ones.

* Identical shingle sets are one node, so copies cost one entry each.
* How rare a shingle is comes from a table of hashed counts over the whole
  corpus.  The table has a fixed size; it only decides the order of the lists,
  so collisions in it cost time and never a link.
* Inside a list each node is first compared with one hub.  Once the links found
  so far are joined into components, only nodes of one list that are still in
  different components are compared with each other.  Every link therefore
  either was verified or joins nodes that are already connected.
* Each node has a sketch of fixed size that bounds how much it can share with
  another.  Whole sets are gathered only for pairs that this bound lets link.
* Sets travel as the upper halves of their shingle hashes.  Links so close to the
  threshold that equal halves of different shingles may have made them are compared
  again with whole hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvisits.llm.components import checkpointed, connected_components
from fieldvisits.llm.counts import corpus_counts
from fieldvisits.llm.tables import key_runs, likely_rows
from fieldvisits.llm.words import mix, shingle_sets, shingles, slices, words

COUNT_SLOTS = 1 << 20
#: Compared pairs that a task remembers, since two nodes often meet in several lists.
REMEMBERED_PAIRS = 1_000_000
SKETCH_BITS = 512
_SIGNED = np.int64
_LINKS = "a long, b long, sure boolean"


def _sets(batch: pa.RecordBatch, size: int) -> tuple[list[np.ndarray], list[int | None]]:
    """Each text's distinct shingles, and one 64-bit identity of that set (empty: none)."""
    found, bounds = shingle_sets(batch["text"], size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found, 3))])[bounds]
    nodes = mix(np.diff(sums) + np.diff(bounds).astype(np.uint64), 4).view(_SIGNED)
    members = [found[low:high] for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return members, [node if len(x) else None for x, node in zip(members, nodes.tolist())]


def _sketches(sets: list[np.ndarray]) -> list[bytes]:
    """For each set, whether an odd number of its members falls on each of SKETCH_BITS bits."""
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    bits = (np.concatenate(sets) % np.uint64(SKETCH_BITS)).astype(np.int64)
    counts = np.bincount(rows * SKETCH_BITS + bits, minlength=len(sets) * SKETCH_BITS)
    return [x.tobytes() for x in np.packbits((counts & 1).astype(bool).reshape(-1, SKETCH_BITS), axis=1)]


def _sketch_words(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def _may_link(x: np.ndarray, y: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these sketches and ``total`` shingles together can be similar enough.

    Shared members cancel out, so each bit that differs stands for a shingle that only one has.
    """
    return np.bitwise_count(x ^ y).sum(axis=1) <= total - 2 * _pair_overlap(total, percent)


def _slot(members: np.ndarray) -> np.ndarray:
    return (members & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each slot are in all documents, on a log scale (0-255)."""

    def count(batch):
        total = np.zeros(COUNT_SLOTS, np.int64)
        for part in slices(batch):
            found, _ = shingles(words(part["text"]), size)
            total += np.bincount(_slot(found), minlength=COUNT_SLOTS)
        return total

    counts = corpus_counts(docs.select("text"), count, COUNT_SLOTS)
    return np.minimum(np.log2(counts + 1.0) * 6, 255).astype(np.uint8)


def _least_overlap(size, percent: int):
    """Shingles that a set of ``size`` shares at least with any partner."""
    return -(-size * percent // 100)


def _pair_overlap(total, percent: int):
    """Shared shingles needed by two sets with ``total`` shingles together."""
    return -(-total * percent // (100 + percent))


def _short_lists(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(shingle, node, size, place): the rarest shingles of each distinct set."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, size))

    def file(batches):
        for batch in batches:
            rare: list[np.ndarray] = []
            nodes, sizes, seen = [], [], set()
            for part in slices(batch):
                for members, node in zip(*_sets(part, size)):
                    if node is None or node in seen:
                        continue
                    seen.add(node)
                    keep = len(members) - _least_overlap(len(members), percent) + 1
                    order = (levels.value[_slot(members)].astype(np.uint64) << np.uint64(56)) | (members >> np.uint64(8))
                    first = np.argpartition(order, keep - 1)[:keep] if keep < len(order) else np.arange(keep)
                    rare.append(members[first[np.argsort(order[first])]])
                    nodes.append(node)
                    sizes.append(len(members))
            if nodes:
                lengths = [len(x) for x in rare]
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.concatenate(rare).view(_SIGNED),
                    "node": np.repeat(np.array(nodes, _SIGNED), lengths),
                    "size": np.repeat(np.array(sizes, np.int32), lengths),
                    "place": np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]),
                })

    return docs.select("text").mapInArrow(file, "shingle long, node long, size int, place int")


def _merge(entries: DataFrame, percent: int) -> DataFrame:
    """Lists with two nodes or more, each entry with its hub and whether the two can link by this list.

    They can't when this shingle, were it the first that they share, leaves too few after it.  Nodes
    that link have a first shared shingle, so they are compared by its list.
    """

    def hubs(batches):
        for batch in key_runs(batches, "shingle"):
            keys = batch["shingle"].to_numpy()
            node, size = batch["node"].to_numpy(), batch["size"].to_numpy()
            same = (keys[1:] == keys[:-1]) & (node[1:] == node[:-1])
            fresh = np.concatenate([[True], ~same])
            keys, node, size = keys[fresh], node[fresh], size[fresh]
            place = batch["place"].to_numpy()[fresh]
            equal = keys[1:] == keys[:-1]
            shared = np.concatenate([[False], equal]) | np.concatenate([equal, [False]])
            # Most lists hold two nodes: leave out those that this list shows not to link.
            pair = np.flatnonzero(equal & ~np.concatenate([[False], equal[:-1]]) & ~np.concatenate([equal[1:], [False]]))
            need = _pair_overlap(size[pair].astype(np.int64) + size[pair + 1], percent)
            apart = pair[(size[pair] - place[pair] < need) | (size[pair + 1] - place[pair + 1] < need)]
            shared[apart] = shared[apart + 1] = False
            shared = np.flatnonzero(shared)
            if not len(shared):
                continue
            hub, last = np.empty(len(shared), np.int64), int(shared[0])
            for i, at in enumerate(shared.tolist()):
                if keys[at] != keys[last] or int(size[last]) * 100 < int(size[at]) * percent:
                    last = at
                hub[i] = last
            need = _pair_overlap(size[shared].astype(np.int64) + size[hub], percent)
            near = (size[shared] - place[shared] >= need) & (size[hub] - place[hub] >= need)
            yield pa.RecordBatch.from_pydict({
                "shingle": keys[shared], "node": node[shared], "size": size[shared], "place": place[shared],
                "hub": node[hub], "near": near,
            })

    ordered = entries.repartition("shingle").sortWithinPartitions("shingle", "size", "node")
    return ordered.mapInArrow(hubs, "shingle long, node long, size int, place int, hub long, near boolean")


def _open_pairs(batch: pa.RecordBatch, part: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each entry of the lists in ``batch``, the later ones that it may still link with.

    They are in another component as ``part`` has it at that moment, have a fitting size
    (and sketch, where ``batch`` has it) and were not this entry's hub or member.
    """
    keys, node, hub = (batch[c].to_numpy() for c in ("shingle", "node", "hub"))
    size, place = (batch[c].to_numpy().astype(np.int64) for c in ("size", "place"))
    sketch = _sketch_words(batch["sketch"]) if "sketch" in batch.schema.names else None
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if (part[low:high] == part[low]).all():
            continue
        for at in range(low, high - 1):
            far = at + 1 + int(np.searchsorted(size[at + 1 : high], size[at] * 100 // percent, "right"))
            other = slice(at + 1, far)
            need = _pair_overlap(size[other] + size[at], percent)
            # the first shared shingle leaves room for the others after it
            fits = (part[other] != part[at]) & (hub[other] != node[at])
            fits &= (size[at] - place[at] >= need) & (size[other] - place[other] >= need)
            later = at + 1 + np.flatnonzero(fits)
            if sketch is not None and len(later):
                later = later[_may_link(sketch[later], sketch[at], size[later] + size[at], percent)]
            if len(later):
                yield at, later


def _open_links(lists: DataFrame, components: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int, bits: int) -> DataFrame:
    """Links (a, b, sure) inside the lists between nodes that are not yet connected.

    First the sketches of the entries concerned are brought to their lists, then the sets of
    the few that remain.  They are compared there, so no pair that fails is ever a row.
    """

    def keep(batches):
        for batch in key_runs(batches, "shingle"):
            wanted = np.zeros(batch.num_rows, bool)
            for at, others in _open_pairs(batch, batch["component"].to_numpy(), percent):
                wanted[at] = wanted[others] = True
            yield batch.filter(pa.array(wanted))

    def regroup(batches):
        """Key each list by what is left of its members: near copies meet in many lists, one is enough."""
        for batch in keep(batches):
            if batch.num_rows:
                keys, node = batch["shingle"].to_numpy(), batch["node"]
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                sums = np.add.reduceat(mix(node.to_numpy().view(np.uint64), 5), starts)
                group = np.repeat(sums.view(_SIGNED), np.diff(np.append(starts, len(keys))))
                # Place and hub belong to a single list, so they rule out no pair of the joint one.
                new = {"shingle": pa.array(group), "place": pa.array(np.zeros(len(keys), np.int32)), "hub": node}
                joint = pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)
                for part in slices(joint, 1 << 20):  # few enough for ordinary binary columns
                    yield part.set_column(part.schema.get_field_index("sketch"), "sketch", part["sketch"].cast(pa.binary()))

    def compare(batches):
        seen: set[tuple[int, int]] = set()
        for batch in key_runs(batches, "shingle"):
            nodes, part = batch["node"].to_pylist(), batch["component"].to_numpy().copy()
            members = [_read_members(x, bits) for x in batch["members"]]
            links = []
            for at, others in _open_pairs(batch, part, percent):
                for other in others.tolist():
                    pair = (min(nodes[at], nodes[other]), max(nodes[at], nodes[other]))
                    if part[at] == part[other] or pair in seen:
                        continue
                    if len(seen) >= REMEMBERED_PAIRS:
                        seen.clear()
                    seen.add(pair)
                    excess = _excess(members[at], members[other], percent)
                    if excess >= 0:
                        links.append((*pair, excess >= _by_chance(members[at], members[other], bits)))
                        part[part == part[other]] = part[at]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*links)], ["a", "b", "sure"])

    order = ("shingle", "size", "node")
    known = lists.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = known.select("shingle", "node", "size", "place", "hub", "component")
    entries = known.repartition("shingle").sortWithinPartitions(*order).mapInArrow(keep, known.schema)
    entries = checkpointed(entries).join(nodes.select("node", "sketch"), "node")
    entries = entries.repartition("shingle").sortWithinPartitions(*order).mapInArrow(regroup, entries.schema)
    entries = checkpointed(entries.distinct())
    entries = entries.join(_members(docs, nodes, entries.select("node"), size, bits), "node")
    return checkpointed(entries.repartition("shingle").sortWithinPartitions(*order).mapInArrow(compare, _LINKS))


def _excess(x: np.ndarray, y: np.ndarray, percent: int) -> int:
    """How many more members two ordered sets share than they need to link (negative: too few).

    Found by binary search of the smaller in the larger.
    """
    x, y = (x, y) if len(x) <= len(y) else (y, x)
    shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return shared - _pair_overlap(len(x) + len(y), percent)


def _by_chance(x: np.ndarray, y: np.ndarray, bits: int) -> float:
    """More members than two sets of different shingles have in common when only ``bits`` are compared."""
    if bits == 64:
        return 0
    expected = len(x) * len(y) / 2.0**bits
    return 2 * expected + 12 / max(1.0, -log10(expected))


def _read_members(members: pa.Scalar, bits: int) -> np.ndarray:
    return np.frombuffer(members.as_buffer(), np.uint64 if bits > 32 else np.uint32)


def _members(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, size: int, bits: int) -> DataFrame:
    """(node, members): the whole shingle sets of the ``wanted`` nodes, read from one document each.

    Members are the upper ``bits`` of the shingle hashes, in order.
    """
    kind = np.uint64 if bits > 32 else np.uint32

    def members(batches):
        for batch in batches:
            for part in slices(batch):
                sets, nodes = _sets(part, size)
                own = pa.array([x == y for x, y in zip(nodes, part["node"].to_pylist())], pa.bool_())
                rows = pa.RecordBatch.from_pydict({"node": part["node"], "members": pa.array([(x >> np.uint64(64 - bits)).astype(kind).tobytes() for x in sets], pa.binary())})
                yield rows.filter(own)  # a repeated doc_id also brings the texts of its other rows

    keys = checkpointed(nodes.select("node", "doc_id").join(wanted.distinct(), "node", "left_semi"))
    texts = likely_rows(docs, keys, "doc_id").join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]))
    return checkpointed(texts.select("node", "text").mapInArrow(members, "node long, members binary"))


def _fitting(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches let them link."""

    def fitting(batches):
        for batch in batches:
            total = batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
            keep = _may_link(_sketch_words(batch["x"]), _sketch_words(batch["y"]), total, percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    nodes = nodes.select("node", "size", "sketch")
    sides = pairs.join(nodes.toDF("a", "a_size", "x"), "a").join(nodes.toDF("b", "b_size", "y"), "b")
    return checkpointed(sides.mapInArrow(fitting, "a long, b long"))


def _probe(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int, bits: int) -> DataFrame:
    """(a, b, sure): the pairs (a, b) whose whole shingle sets are similar enough."""

    def overlap(batches):
        for batch in batches:
            sides = [[_read_members(x, bits) for x in batch[side]] for side in ("x", "y")]
            excess = np.array([_excess(x, y, percent) for x, y in zip(*sides)], np.int64)
            sure = excess >= np.array([_by_chance(x, y, bits) for x, y in zip(*sides)])
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(sure)], ["a", "b", "sure"]).filter(pa.array(excess >= 0))

    sets = _members(docs, nodes, pairs.select(F.explode(F.array("a", "b")).alias("node")), size, bits)
    sides = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return checkpointed(sides.select("a", "b", "x", "y").mapInArrow(overlap, _LINKS))


def _touched(lists: DataFrame, links: DataFrame, wrong: DataFrame) -> DataFrame:
    """The lists with a node that ``links``, some of them ``wrong``, connect to one of a wrong link."""
    members = checkpointed(connected_components(links))
    groups = members.join(wrong.select(F.col("a").alias("node")), "node", "left_semi").select("component").distinct()
    nodes = members.join(groups, "component", "left_semi").select("node")
    return lists.join(lists.join(nodes, "node", "left_semi").select("shingle").distinct(), "shingle", "left_semi")


def similar_documents(docs: DataFrame, percent: int = 80, shingle_words: int = 5, first_bits: int = 32) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Two documents link when their sets of distinct shingles have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the smallest
    doc_id that can be reached over links, the document's own included.  A text
    with fewer than ``shingle_words`` words has its whole word sequence as its
    one shingle.  Null, empty and blank texts have no shingle, link with nothing
    and form a component each.  Rows that repeat a doc_id are each returned.
    Other columns are ignored.

    ``first_bits`` (at most 32) of each shingle's hash are compared at first, and all 64
    where these leave a doubt; it changes the work, not the result.
    """
    docs = docs.select("doc_id", "text")

    def sizes(batches):
        for batch in batches:
            for part in slices(batch):
                sets, nodes = _sets(part, shingle_words)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "node": pa.array(nodes, pa.int64()),
                    "sketch": pa.array(_sketches(sets), pa.binary()),
                })

    rows = checkpointed(docs.mapInArrow(sizes, "doc_id long, n_shingles long, node long, sketch binary"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"), F.min("sketch").alias("sketch")
    )
    lists = checkpointed(_merge(_short_lists(docs, shingle_words, percent), percent))

    met = lists.where("hub <> node")
    tried = met.where("near").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    tried = _fitting(tried.distinct(), nodes, percent)
    whole = (nodes, docs, shingle_words, percent, 64)

    def checked(links: DataFrame) -> DataFrame:
        sure = links.where("sure").select("a", "b")
        return sure.union(_probe(links.where("not sure").select("a", "b").distinct(), *whole).select("a", "b"))

    links = checked(_probe(tried, nodes, docs, shingle_words, percent, first_bits))
    found = _open_links(lists, connected_components(links), nodes, docs, shingle_words, percent, first_bits)
    right = checked(found)
    wrong = checkpointed(found.where("not sure").select("a", "b").subtract(right))
    if not wrong.isEmpty():  # nodes that a wrong link connected were not compared with each other
        again = _touched(lists, links.union(found.select("a", "b")), wrong)
        right = right.union(_open_links(again, connected_components(links.union(right)), *whole).select("a", "b"))
    links = links.union(right)
    members = connected_components(links)
    smallest = nodes.select("node", "doc_id").join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    group = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = smallest.join(group, "component").select("node", "component_id")
    return rows.join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
