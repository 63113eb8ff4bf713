"""Packing tokenized documents into training sequences of several lengths.

Each task packs the documents it reads, so no text is shuffled.  A document goes
to the shortest window (context tier) that holds it; windows are opened from the
longest documents down and their gaps filled with the longest shorter pieces that
fit, the last gap by cutting a piece.  All sequences but the last one of a task
are therefore exactly full.  Sequences of every tier are dealt evenly over the
step groups.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fieldvisits.llm.words import text_bytes, words

TIERS = (512, 1024, 2048)
STEP_TOKENS = 64 * 2048
#: Tokens that a task gathers before it packs them.
BLOCK_TOKENS = 16 * STEP_TOKENS
#: Texts that are encoded together, and words whose ids a task remembers.
ENCODED_ROWS = 1024
CACHED_WORDS = 1_500_000
_WIDTH = 4  # bytes of an id
_LENGTH = attrgetter("length")
#: A mark that the tokenizer splits off anyway.  In lower case U+0130 ends in an accent, which stays with the mark.
_LAST_MARK = r"^((?s:.*)[^\P{L}\x{130}])[.,]$"


class Piece(NamedTuple):
    length: int
    start: int
    doc: tuple  # (doc_id, tokens of the document)
    ids: bytes


def _picked(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``values`` one after the other, and the edges between them."""
    edges = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(starts - edges[:-1], lengths) + np.arange(edges[-1])], edges


class Vocabulary(NamedTuple):
    """Words by their hash; ``ids[edges[i]:edges[i + 1]]`` are the ids of word ``i``."""

    hashes: np.ndarray
    ids: np.ndarray
    edges: np.ndarray


_NO_WORDS = Vocabulary(np.zeros(0, np.uint64), np.zeros(0, "<u4"), np.zeros(1, np.int64))


@lru_cache(maxsize=1)
def encoder(model: str) -> Callable[[pa.Array], list[bytes]]:
    """A function from texts to little-endian 32-bit ids, for a tokenizer that ignores
    case, splits at blanks and parts letters from marks.

    It encodes each distinct word once and remembers the ids; texts are put together from them as
    arrays.  A text that may hold a special token is encoded as it is.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    known = _NO_WORDS

    def encode_words(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and the edges between them."""
        names = pc.ascii_lower(names)
        stems = pc.replace_substring_regex(names, _LAST_MARK, r"\1").dictionary_encode()
        found = tokenizer.encode_batch_fast([*stems.dictionary.to_pylist(), ".", ",", ""], add_special_tokens=False)
        lists = [x.ids for x in found]
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter(chain.from_iterable(lists), "<u4", int(lengths.sum()))
        marked = pc.match_substring_regex(names, _LAST_MARK).to_numpy(zero_copy_only=False)
        mark = np.where(marked, np.where(pc.ends_with(names, ".").to_numpy(zero_copy_only=False), -3, -2), -1) + len(lists)
        parts = np.stack([stems.indices.to_numpy(), mark], axis=1).reshape(-1)
        ids, edges = _picked(ids, (np.cumsum(lengths) - lengths)[parts], lengths[parts])
        return ids, edges[::2]

    def encode(texts: pa.Array) -> list[bytes]:
        nonlocal known
        special = pc.match_substring(texts, "<|").fill_null(False)
        plain = pc.if_else(special, "", texts)
        found = words(plain)
        coded = pa.array(found.hashes).dictionary_encode()
        index, distinct = coded.indices.to_numpy(), coded.dictionary
        if len(known.hashes) > CACHED_WORDS:
            known = _NO_WORDS
        slots = pc.index_in(distinct, value_set=pa.array(known.hashes)).fill_null(-1).to_numpy().copy()
        fresh = np.flatnonzero(slots < 0)
        if len(fresh):
            first = np.zeros(len(distinct), np.int64)
            first[index[::-1]] = np.arange(len(index))[::-1]
            data, bounds = text_bytes(plain)
            at = first[fresh]
            home = bounds[np.searchsorted(found.offsets, at, "right") - 1]
            letters, edges = _picked(data, home + found.starts[at], found.ends[at] - found.starts[at])
            names = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(edges), pa.py_buffer(letters))
            ids, edges = encode_words(names)
            slots[fresh] = len(known.hashes) + np.arange(len(fresh))
            known = Vocabulary(
                np.concatenate([known.hashes, distinct.to_numpy()[fresh]]),
                np.concatenate([known.ids, ids]),
                np.concatenate([known.edges, known.edges[-1] + edges[1:]]),
            )
        lengths = np.diff(known.edges)
        ids, edges = _picked(known.ids, known.edges[slots][index], lengths[slots][index])
        bounds = edges[found.offsets].tolist()
        out = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
            out[i] = np.array(tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
        return out

    return encode


def cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    """The first ``at`` tokens of a piece, and the rest."""
    head = Piece(at, piece.start, piece.doc, piece.ids[: at * _WIDTH])
    return head, Piece(piece.length - at, piece.start + at, piece.doc, piece.ids[at * _WIDTH :])


def fill_windows(pieces: list[Piece], tiers: Sequence[int]) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows (tier, pieces), and pieces left over that fill none."""
    windows, pool = [], []
    for piece in pieces:
        while piece.length > tiers[-1]:
            full, piece = cut(piece, tiers[-1])
            windows.append((tiers[-1], [full]))
        pool.append(piece)
    pool.sort(key=_LENGTH)  # by length alone: ids of documents can be null
    while pool:
        held = [pool.pop()]
        tier = next(t for t in tiers if t >= held[0].length)
        gap = tier - held[0].length
        while gap and pool:
            fits = bisect_right(pool, gap, key=_LENGTH)
            piece = pool.pop(max(0, fits - 1))
            if piece.length > gap:
                piece, rest = cut(piece, gap)
                insort(pool, rest, key=_LENGTH)
            held.append(piece)
            gap -= piece.length
        if gap:
            return windows, held
        windows.append((tier, held))
    return windows, []


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    tiers: Sequence[int] = TIERS,
    end_id: int = 1,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text) in sequences of at most ``max(tiers)`` tokens.

    One row per piece: doc_id, start (its document's tokens before it), length, ids
    (little-endian 32-bit), doc_tokens, sequence_id, offset (place in the sequence),
    tier (the sequence's window) and step_id (its step group).  A document is its text's
    ids and ``end_id``; a null or empty text is ``end_id`` alone.  Each token lies in
    exactly one piece.  Only the last sequence of each task is shorter than its tier.

    ``docs`` should be read from a table or checkpoint, whose tasks see the same rows in
    the same order when they run again.  Other columns are ignored.
    """
    tiers = tuple(sorted(tiers))
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    end = end_id.to_bytes(_WIDTH, "little")
    columns = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "tier", "step_id")

    def pack(batches):
        encode = encoder(model.value)
        first = TaskContext.get().partitionId() << 32
        made = {"sequence": first, "step": first}

        def rows(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            steps = max(1, round(sum(tier for tier, _ in windows) / step_tokens))
            out = []
            # in order of tier, so that each step gets as many sequences of a tier as any other
            for i, (tier, pieces) in enumerate(sorted(windows, key=lambda w: -w[0])):
                offset = 0
                for p in pieces:
                    out.append((p.doc[0], p.start, p.length, p.ids, p.doc[1], made["sequence"], offset, tier, made["step"] + i % steps))
                    offset += p.length
                made["sequence"] += 1
            made["step"] += steps
            return pa.RecordBatch.from_arrays(
                [pa.array(x, pa.binary() if name == "ids" else pa.int64()) for name, x in zip(columns, zip(*out))], columns
            )

        waiting, tokens = [], 0
        for batch in batches:
            texts = batch["text"].fill_null("")
            parts = (encode(texts.slice(i, ENCODED_ROWS)) for i in range(0, len(texts), ENCODED_ROWS))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), chain.from_iterable(parts)):
                ids += end
                length = len(ids) // _WIDTH
                waiting.append(Piece(length, 0, (doc_id, length), ids))
                tokens += length
                if tokens >= BLOCK_TOKENS:
                    windows, waiting = fill_windows(waiting, tiers)
                    tokens = sum(p.length for p in waiting)
                    yield rows(windows)
        windows, rest = fill_windows(waiting, tiers)
        if rest:
            windows.append((tiers[-1], rest))
        if windows:
            yield rows(windows)

    schema = ", ".join(f"{name} {'binary' if name == 'ids' else 'long'}" for name in columns)
    return docs.select("doc_id", "text").mapInArrow(pack, schema)
