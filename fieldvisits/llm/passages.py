"""Passages that documents share word for word or nearly so.

Two passages that nearly equal each other have a long run of words in common: an edit
in the middle breaks all shingles around it, so few edits are allowed and the longest
part between them is long.  Every text files its runs of words (seeds) under their
hashes, but only the smallest hash of each stretch as long as that part allows, so two
such passages always meet under one seed.  A Cartesian tree over the hashes gives these
places.

That holds unless both passages repeat some words: around these, they can have their parts in
another order without an edit.  Such passages are also filed under their smallest single
shingles, so many that two similar ones have one of them in common.

Where the words up to a whole passage before or after the seed are the same in an earlier
document, hashes tell so.  At all other places the shingles around the seed are compared:
first side by side with two earlier documents of the seed's list, many places at once, and
where that leaves documents of the list unconnected, with all others that have enough of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvisits.llm.components import checkpointed
from fieldvisits.llm.tables import key_runs, likely_rows
from fieldvisits.llm.words import mix, runs, shingles, slices, words

_RESULT = ("doc_id", "start_word", "end_word", "other_doc_id", "other_start_word", "other_end_word", "similarity")


def repeated_words(shingle_words: int) -> int:
    """Words in a row that a passage has to hold twice to count as one that repeats itself."""
    return min(2, shingle_words - 1)


def common_run(least: int, shingle_words: int, similarity: float) -> int:
    """Shingles in a row that two runs of ``least`` shingles share when they are similar enough.

    One of them must not repeat itself (see :func:`repeated_words`): then at least
    ``shingle_words`` less these words shingles are broken between two shared parts of the
    other, which may have fewer distinct shingles.
    """
    broken, shortest = shingle_words - repeated_words(shingle_words), least
    for distinct in range(least, 0, -1):
        shared = ceil((least + distinct) * similarity / (1 + similarity) - 1e-9)
        if shared > distinct:
            break
        shortest = min(shortest, ceil(shared / ((distinct - shared) // broken + 1)))
    return shortest


def repeats_itself(words: np.ndarray, length: int, run: int) -> np.ndarray:
    """For every stretch of ``length`` words, whether it holds some ``run`` words in a row twice."""
    count = len(words) - length + 1
    if not run:
        return np.ones(count, bool)
    found = runs(words, run)
    order = np.argsort(found, kind="stable")
    again = found[order[1:]] == found[order[:-1]]
    first, second = order[:-1][again], order[1:][again]
    near = second - first <= length - run
    changes = np.zeros(count + 1, np.int64)
    np.add.at(changes, np.maximum(second[near] + run - length, 0), 1)
    np.add.at(changes, np.minimum(first[near] + 1, count), -1)
    return np.cumsum(changes[:-1]) > 0


def smallest_places(values: np.ndarray, starts: np.ndarray, least: int, similarity: float) -> np.ndarray:
    """Where the smallest values of the runs of ``least`` values at ``starts`` are: so many of
    each run that two similar enough ones have one of them in common."""
    found = [np.zeros(0, np.int64)]
    for low in range(0, len(starts), 1 << 14):
        part = starts[low : low + (1 << 14)]
        lines = np.lib.stride_tricks.sliding_window_view(values, least)[part]
        ordered = np.sort(lines, axis=1)
        rank = np.ones(lines.shape, np.int64)
        rank[:, 1:] += np.cumsum(ordered[:, 1:] != ordered[:, :-1], axis=1)
        needed = rank[:, -1] - np.ceil(similarity * rank[:, -1] - 1e-9) + 1
        limit = ordered[np.arange(len(part)), (rank >= needed[:, None]).argmax(axis=1)]
        line, step = np.nonzero(lines <= limit[:, None])
        found.append(np.unique(part[line] + step))
    return np.unique(np.concatenate(found))


def compact_windows(values: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(first, smallest, last) positions of every maximal run of at least ``least``
    values that has its smallest value at ``smallest`` (the leftmost of equal ones)."""
    found, open_runs = [], [(0, len(values))] if len(values) >= least else []
    while open_runs:
        low, high = open_runs.pop()
        at = low + int(values[low:high].argmin())
        found.append((low, at, high - 1))
        if at - low >= least:
            open_runs.append((low, at))
        if high - at > 1024:  # a text that repeats itself has this value at many places: take them at once
            for again in (at + 1 + np.flatnonzero(values[at + 1 : high] == values[at])).tolist():
                if high - at <= least:
                    break
                found.append((at + 1, again, high - 1))
                if again - at > least:
                    open_runs.append((at + 1, again))
                at = again
        if high - at > least:
            open_runs.append((at + 1, high))
    return found


def _keys(found: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Even keys for all runs of ``seed`` shingles, and odd ones for all single shingles."""
    return runs(found, seed) & ~np.uint64(1), found | np.uint64(1)


def _places(docs: DataFrame, size: int, least: int, seed: int, stretch: int, similarity: float) -> DataFrame:
    """(key, doc_id, at, first, last, before, after): the seeds of every text.

    ``first`` and ``last`` are where the passages that end and that begin with the seed
    start (moved inside the text), ``before`` and ``after`` the hashes of these passages.
    """

    def make(batches):
        for batch in batches:
            for part in slices(batch, 256):
                text = words(part["text"])
                found, bounds = shingles(text, size)
                all_seeds, singles = _keys(found, seed)
                all_passages = runs(found, least)
                out = []

                def add(doc_id, keys, length, passages, at):
                    first, last = np.maximum(at + length - least, 0), np.minimum(at, len(passages) - 1)
                    row = np.stack([keys[at], np.full(len(at), doc_id).view(np.uint64), *(x.astype(np.uint64) for x in (at, first, last)), passages[first], passages[last]])
                    # The same surroundings count once in a document.
                    _, fresh = np.unique(mix(mix(row[0]) + row[5], 1) + row[6], return_index=True)
                    out.append(row[:, fresh])

                for doc_id, start, low, high in zip(part["doc_id"].to_pylist(), text.offsets.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    if high - low < least or doc_id is None:
                        continue
                    seeds, passages = all_seeds[low : high - seed + 1], all_passages[low : high - least + 1]
                    add(doc_id, seeds, seed, passages, np.sort(np.array([at for _, at, _ in compact_windows(seeds, stretch)])))
                    repeating = repeats_itself(text.hashes[start : start + high - low + size - 1], least + size - 1, repeated_words(size))
                    if repeating.any():
                        starts = np.flatnonzero(repeating)
                        starts = starts[np.unique(passages[starts], return_index=True)[1]]  # equal passages once
                        at = smallest_places(singles[low:high], starts, least, similarity)
                        add(doc_id, singles[low:high], 1, passages, at)
                if out:
                    key, ids, at, first, last, before, after = np.concatenate(out, axis=1).view(np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "key": key, "doc_id": ids, "at": at.astype(np.int32), "first": first.astype(np.int32), "last": last.astype(np.int32), "before": before, "after": after,
                    })

    return docs.select("doc_id", "text").mapInArrow(make, "key long, doc_id long, at int, first int, last int, before long, after long")


def _meetings(places: DataFrame) -> DataFrame:
    """The places whose seed several documents have, as far as they matter later.

    ``other_doc_id`` is the first document with the same passage before or after the seed,
    ``start`` and ``other_start`` are where it begins.  ``compare`` marks the places of lists in
    which some place found none; of equal surroundings only the first are marked.
    """

    def meet(batches):
        for batch in key_runs(batches, "key"):
            keys, docs, first, last, before, after = (batch[c].to_numpy() for c in ("key", "doc_id", "first", "last", "before", "after"))
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            lengths = np.diff(np.append(starts, len(keys)))
            spread = mix(keys.view(np.uint64))

            def earliest(*hashes: np.ndarray) -> np.ndarray:
                group = spread
                for x in hashes:
                    group = mix(group + x.view(np.uint64), 1)
                _, at, inverse = np.unique(group, return_index=True, return_inverse=True)
                return at[inverse]

            left, right = earliest(before), earliest(after)
            by_left, by_right = docs[left] != docs, docs[right] != docs
            settled = by_left | by_right
            other = np.where(by_left, left, right)
            start, other_start = np.where(by_left, first, last), np.where(by_left, first[other], last[other])
            lone = ~settled & (docs != np.repeat(docs[starts], lengths))
            compare = np.repeat(np.logical_or.reduceat(lone, starts), lengths) & (earliest(before, after) == np.arange(len(keys)))
            kept = pa.array(compare | (settled & (keys & 1 == 0)))  # equal passages also meet under an even key
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"], batch["doc_id"], batch["at"], pa.array(compare), pa.array(docs[other], mask=~settled),
                    pa.array(start.astype(np.int32)), pa.array(other_start.astype(np.int32)),
                ],
                ["key", "doc_id", "at", "compare", "other_doc_id", "start", "other_start"],
            ).filter(kept)

    ordered = places.repartition("key").sortWithinPartitions("key", "doc_id", "at")
    return ordered.mapInArrow(meet, "key long, doc_id long, at int, compare boolean, other_doc_id long, start int, other_start int")


def _surroundings(texts: DataFrame, places: DataFrame, size: int, least: int, seed: int) -> DataFrame:
    """(key, doc_id, at, linked, members): the shingles that a passage with the seed can reach.

    ``linked`` is the earlier document that has the same passage there, if any.
    """

    def read(batches):
        for batch in batches:
            for part in slices(batch, 256):
                found, bounds = shingles(words(part["text"]), size)
                keys = [x.view(np.int64) for x in _keys(found, seed)]
                out = []
                for doc_id, wanted, low, high in zip(part["doc_id"].to_pylist(), part["places"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    for p in wanted:
                        single = p["key"] & 1
                        length = 1 if single else seed
                        first = max(0, p["at"] + length - least)
                        members = found[low:high][first : p["at"] + least]
                        # a repeated doc_id also meets its other rows' places
                        if p["at"] + length <= high - low and keys[single][low + p["at"]] == p["key"]:
                            out.append((p["key"], doc_id, p["at"], p["linked"], members.tobytes()))
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], ["key", "doc_id", "at", "linked", "members"])

    place = F.struct("key", "at", F.col("other_doc_id").alias("linked"))
    wanted = places.groupBy("doc_id").agg(F.collect_list(place).alias("places"))
    return likely_rows(texts, places, "doc_id").join(wanted, "doc_id").mapInArrow(read, "key long, doc_id long, at int, linked long, members binary")


def fresh_members(x: np.ndarray, least: int) -> np.ndarray:
    """For every run of ``least`` values, which of them are the first of their kind in it."""
    order = np.argsort(x, kind="stable")
    again = x[order[1:]] == x[order[:-1]]
    before = np.full(len(x), -1)
    before[order[1:][again]] = order[:-1][again]
    return np.lib.stride_tricks.sliding_window_view(before, least) < np.arange(len(x) - least + 1)[:, None]


class Matcher:
    """Finds where two of the stretches ``members`` have ``least`` shingles that are alike."""

    def __init__(self, members: list[np.ndarray], least: int, similarity: float):
        _, codes = np.unique(np.concatenate(members), return_inverse=True)
        self.codes = np.split(codes, np.cumsum([len(x) for x in members])[:-1])
        self.marks = np.zeros(len(codes), bool)
        self.least, self.similarity = least, similarity
        self.spans = np.arange(max(1, max(len(x) for x in members) - least + 1))[:, None] + np.arange(least)
        self._known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def fresh(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Which shingles are the first of their kind in each passage of a stretch, and how many."""
        if at not in self._known:
            if len(self._known) >= 10_000:
                self._known.clear()
            found = fresh_members(self.codes[at], self.least)
            self._known[at] = found, found.sum(axis=1)
        return self._known[at]

    def _shared(self, at: int, others: np.ndarray) -> np.ndarray:
        """How many distinct shingles of ``others`` each passage of a stretch has."""
        self.marks[others] = True
        hits = self.marks[self.codes[at]]
        self.marks[others] = False
        return np.count_nonzero(self.fresh(at)[0] & hits[self.spans[: len(hits) - self.least + 1]], axis=1)

    def match(self, a: int, b: int) -> tuple[int, int, float] | None:
        """Where the alike shingles begin in stretches ``a`` and ``b``, and their Jaccard similarity."""
        x, y = self.codes[a], self.codes[b]
        if min(len(x), len(y)) < self.least:
            return None
        sizes, other_sizes = self.fresh(a)[1], self.fresh(b)[1]
        # No passage of b can be more similar to these of a
        shared = self._shared(a, y)
        most = shared / (sizes + np.maximum(other_sizes.min(), shared) - shared)
        if most.max() < self.similarity:
            return None
        shared = self._shared(b, x)
        if (shared / (other_sizes + np.maximum(sizes.min(), shared) - shared)).max() < self.similarity:
            return None
        for i in np.argsort(-most, kind="stable").tolist():
            if most[i] < self.similarity:
                return None
            both = self._shared(b, x[i : i + self.least])
            alike = both / (sizes[i] + other_sizes - both)
            j = int(np.argmax(alike))
            if alike[j] >= self.similarity:
                return i, j, float(alike[j])
        return None


def partners(
    members: list[np.ndarray], docs: np.ndarray, wanted: np.ndarray, matcher: Matcher,
    useful: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, Iterator[int]]]:
    """For each ``wanted`` stretch, those of other ``docs`` that share enough shingles for a passage.

    Of two wanted ones, the later gets the earlier.  They are looked up by the shingles that are
    rarest here: so many of each passage that a partner must have one of them.  A line that all
    stretches have in common brings none together.  Partners are checked as they are asked for,
    and only while they are ``useful``, so that taking the first one is cheap.
    """
    least, similarity = matcher.least, matcher.similarity
    lengths, total = np.array([len(x) for x in members]), len(matcher.marks)
    stretch = np.repeat(np.arange(len(members)), lengths)
    found, first = np.unique(stretch * total + np.concatenate(matcher.codes), return_index=True)
    stretch, codes = np.divmod(found, total)
    places = first - (np.cumsum(lengths) - lengths)[stretch]
    sizes, counts = np.bincount(stretch), np.bincount(codes)
    # Distinct shingles that any passage of a stretch has at least (-1: not counted yet)
    fewest = np.where(sizes == lengths, least, -1)
    floor = least if fewest.min() == least else 0

    def count(rows: np.ndarray) -> None:
        for i in rows[fewest[rows] < 0].tolist():
            fewest[i] = matcher.fresh(i)[1].min()

    listed = stretch[np.argsort(codes, kind="stable")]
    ends, edges = np.cumsum(counts), np.concatenate([[0], np.cumsum(sizes)])

    def enough(at: int, met: np.ndarray) -> np.ndarray:
        own, found = codes[edges[at] : edges[at + 1]], sizes[met]
        line = np.repeat(np.arange(len(met)), found)
        theirs = codes[np.arange(len(line)) + np.repeat(edges[met] - np.cumsum(found) + found, found)]
        spot = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
        known = own[spot] == theirs
        hits = np.zeros((len(met), len(members[at]) + 1), np.int16)
        hits[line[known], places[edges[at] + spot[known]] + 1] = 1
        if len(own) == len(members[at]):  # count what one passage holds
            sums = np.cumsum(hits, axis=1)
            shared = (sums[:, least:] - sums[:, :-least]).max(axis=1)
        else:
            shared = hits.sum(axis=1)
        close = shared >= similarity * fewest[at] - 1e-9
        met, shared = met[close], shared[close]
        count(met)
        return met[shared * (1 + similarity) >= similarity * (fewest[at] + fewest[met]) - 1e-9]

    def checked(at: int, met: np.ndarray) -> Iterator[int]:
        low, size = 0, 16
        while low < len(met):
            part = met[low : low + size]
            part = part[useful(at, part)]
            if len(part):
                yield from enough(at, part).tolist()
            low, size = low + size, 4 * size

    count(np.flatnonzero(wanted))
    least_common = similarity * np.maximum(fewest, (fewest + floor) / (1 + similarity))
    for at in np.flatnonzero(wanted).tolist():
        own, need = codes[edges[at] : edges[at + 1]], ceil(least_common[at] - 1e-9)
        if len(own) == len(members[at]):
            rare = own[np.argsort(places[edges[at] : edges[at + 1]])]
            order = np.argsort(counts[rare], kind="stable")
            ranks = np.empty(len(order), np.int64)
            ranks[order] = np.arange(len(order))
            passages = np.lib.stride_tricks.sliding_window_view(ranks, least)
            last = np.partition(passages, least - need, axis=1)[:, least - need, None]
            rare = rare[order[np.unique(passages[passages <= last])]]
        else:
            rare = own[np.argsort(counts[own], kind="stable")][: len(own) - need + 1]
        rare = rare[counts[rare] > 1]
        if len(rare):
            met = np.concatenate([listed[ends[c] - counts[c] : ends[c]] for c in rare.tolist()])
            met = met[((met < at) | ~wanted[met]) & (docs[met] != docs[at]) & useful(at, met)]
            if len(met):
                yield at, checked(at, np.unique(met))


class Stretches(NamedTuple):
    """``shingles[edges[i]:edges[i + 1]]`` is stretch ``i``; ``lead`` is how far its text's start cuts it short."""

    shingles: np.ndarray
    edges: np.ndarray
    lead: np.ndarray

    def side_by_side(self, rows: np.ndarray, width: int) -> np.ndarray:
        """One line per stretch of ``rows``, with its seed in the same column; 0 where there is no text."""
        sizes = self.edges[rows + 1] - self.edges[rows]
        line = np.repeat(np.arange(len(rows)), sizes)
        step = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out = np.zeros((len(rows), width), np.uint64)
        out[line, self.lead[rows][line] + step] = self.shingles[self.edges[rows][line] + step]
        return out


def _distinct(lines: np.ndarray) -> np.ndarray:
    ordered = np.sort(lines, axis=1)
    return 1 + (ordered[:, 1:] != ordered[:, :-1]).sum(axis=1)


def aligned_matches(found: Stretches, rows: np.ndarray, others: np.ndarray, least: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of stretches with the seed in common: the column where the ``least``
    shingles begin that agree most side by side, and their Jaccard similarity (0: too short)."""
    starts, alike = np.zeros(len(rows), np.int64), np.zeros(len(rows))

    def in_passages(marks: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(marks), width + 1), np.int16)
        np.cumsum(marks, axis=1, out=sums[:, 1:])
        return sums[:, least:] - sums[:, :-least]

    for low in range(0, len(rows), 4096):
        part = slice(low, low + 4096)
        x, y = found.side_by_side(rows[part], width), found.side_by_side(others[part], width)
        whole = in_passages((x != 0) & (y != 0)) == least
        agree = np.where(whole, in_passages(x == y), -1)
        starts[part] = at = agree.argmax(axis=1)
        columns = at[:, None] + np.arange(least)
        x, y = np.take_along_axis(x, columns, 1), np.take_along_axis(y, columns, 1)
        union = _distinct(np.concatenate([x, y], axis=1))
        alike[part] = np.where(whole.any(axis=1), (_distinct(x) + _distinct(y) - union) / union, 0)
    return starts, alike


def _groups(ids: np.ndarray, earlier: np.ndarray, linked: np.ndarray, known: np.ndarray) -> np.ndarray:
    """A label for each place of one list, the same for places known to be connected.

    ``ids`` are its documents in order, ``earlier`` the place that each was paired with (or
    itself), ``linked`` the document with the same passage where that is ``known``.
    """
    own = np.arange(len(ids))
    to = np.where(earlier != own, earlier, np.searchsorted(ids, ids))
    spot = np.minimum(np.searchsorted(ids, linked), own)
    to = np.where(known & (ids[spot] == linked), spot, to)
    while (to[to] != to).any():
        to = to[to]
    return to


def _similar(around: DataFrame, passage_words: int, least: int, seed: int, similarity: float) -> DataFrame:
    """Pairs of similar passages that connect all documents of a seed's list which have some."""

    def compare(batches):
        width = 2 * least - 1
        for batch in key_runs(batches, "key"):
            keys, ids, at = (batch[c].to_numpy() for c in ("key", "doc_id", "at"))
            reach = least - np.where(keys & 1, 1, seed)
            first = np.maximum(at - reach, 0).astype(np.int64)
            members = batch["members"].cast(pa.large_binary())
            _, offsets, data = members.buffers()
            edges = np.frombuffer(offsets, np.int64)[members.offset : members.offset + len(members) + 1]
            found = Stretches(np.frombuffer(data[: edges[-1]], np.uint64), edges // 8, reach - (at - first))
            lists = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            heads = np.repeat(lists[:-1], np.diff(lists))
            fresh = np.concatenate([[True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])])
            before = np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0)) - 1
            settled = batch["linked"].is_valid().to_numpy(zero_copy_only=False)
            linked = batch["linked"].fill_null(0).to_numpy()
            unpaired = ~settled & (ids != ids[heads])
            paired_with = np.arange(len(keys))
            out = []

            def add(rows, i, others, j, alike):
                i, j = first[rows] + i, first[others] + j
                out.append((ids[rows], i, i + passage_words, ids[others], j, j + passage_words, alike))

            for earlier in (heads, before):
                rows = np.flatnonzero(unpaired)
                columns, alike = aligned_matches(found, rows, earlier[rows], least, width)
                hit = alike >= similarity
                rows, columns, others = rows[hit], columns[hit], earlier[rows][hit]
                add(rows, columns - found.lead[rows], others, columns - found.lead[others], alike[hit])
                unpaired[rows] = False
                paired_with[rows] = others
            for low, high in zip(lists[:-1].tolist(), lists[1:].tolist()):
                lone = unpaired[low:high]
                if not lone.any():  # every document is connected to an earlier one
                    continue
                part = slice(low, high)
                members = [found.shingles[a:b] for a, b in zip(found.edges[low:high].tolist(), found.edges[low + 1 : high + 1].tolist())]
                group = _groups(ids[part], paired_with[part] - low, linked[part], settled[part])
                # Two groups that are not connected are never both the largest.
                wanted = lone | (group != np.bincount(group).argmax())
                useful = lambda row, met: (group[met] != group[row]) | (lone[row] & (met < row))
                matcher = Matcher(members, least, similarity)
                for row, others in partners(members, ids[part], wanted, matcher, useful):
                    for other in others:
                        if not useful(row, other):
                            continue
                        match = matcher.match(row, other)
                        if match is None:
                            continue
                        i, j, alike = match
                        if other < row:
                            add(np.array([low + row]), i, np.array([low + other]), j, np.array([alike]))
                            lone[row] = False
                        else:
                            add(np.array([low + other]), j, np.array([low + row]), i, np.array([alike]))
                        group[group == group[other]] = group[row]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], _RESULT)

    schema = ", ".join(f"{c} {'double' if c == 'similarity' else 'long'}" for c in _RESULT)
    return around.repartition("key").sortWithinPartitions("key", "doc_id", "at").mapInArrow(compare, schema)


def shared_passages(docs: DataFrame, passage_words: int = 50, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that near-equal one of another document.

    One row per pair of stretches of ``passage_words`` words: doc_id, start_word, end_word
    (exclusive), other_doc_id, other_start_word, other_end_word, similarity (Jaccard, of
    their shingles).  ``doc_id`` is the larger id.  Of many documents that share a passage,
    each is paired with one that comes first, and any two with similar passages are connected
    by such pairs.  A longer passage gives several rows.  Shorter, empty and null texts and
    null ids have none; repeats inside one document, or between rows with the same id, don't
    count.  Other columns are ignored.
    """
    least = passage_words - shingle_words + 1
    run = common_run(least, shingle_words, similarity)
    seed = (run + 1) // 2
    met = checkpointed(_meetings(_places(docs, shingle_words, least, seed, run - seed + 1, similarity)))
    around = _surroundings(docs.select("doc_id", "text"), met.where("compare"), shingle_words, least, seed)
    near = _similar(around, passage_words, least, seed, similarity)
    start, other = F.col("start").cast("long"), F.col("other_start").cast("long")
    same = met.where("other_doc_id is not null and key % 2 = 0").select(
        "doc_id", start, start + passage_words, "other_doc_id", other, other + passage_words, F.lit(1.0)
    )
    return same.toDF(*_RESULT).union(near).distinct()
