"""Exact top-k search by inner product, in three phases with one safe cutoff per query.

Each task of the vector table scores its vectors once and keeps a list of its k best per
query.  The k-th best score of all lists is a cutoff that no true result lies below.  Sent
back to the lists, it lets through little more than the results, whose order and ties are
then settled exactly.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldvisits.llm.components import checkpointed

#: Bytes of query vectors that are sent to every task at once; more queries take more passes.
QUERY_BYTES = 64 << 20
#: Queries scored at once against a block of vectors, and rows of such a block.
QUERY_ROWS = 512
BLOCK_ROWS = 4096
SCALE = 256
_NONE = np.iinfo(np.int64).min


def to_matrix(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """floor(SCALE * x) of the usable vectors as rows of doubles, and which ones are usable.

    Vectors that are null or hold a null, NaN or infinite component are not.  Shorter ones
    are filled up with zeros to ``width`` (default: the longest), longer ones cut.
    """
    lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    start = vectors.offsets[0].as_py() if len(vectors) else 0
    parts = vectors.values.slice(start, int(lengths.sum())).cast(pa.float64())
    flat = parts.fill_null(np.nan).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(vectors)), lengths)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[owner[~np.isfinite(flat)]] = False
    width = int(lengths.max(initial=0)) if width is None else width
    column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(vectors), width))
    keep = (column < width) & usable[owner]
    out[owner[keep], column[keep]] = np.floor(SCALE * flat[keep])
    return out[usable], usable


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles as long as they hold every sum exactly."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, queries.shape[1])
    if largest < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def _better(best: np.ndarray, scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """``best`` (scores and ids, a row per query) after rows ``own`` with these ``scores``.

    Each row holds its query's best entries in order; of equal scores the smaller id is first.
    """
    k = best.shape[2]
    least = best[0, :, -1:]
    if scores.shape[1] > k and (least == _NONE).any():
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k, None])
    query, row = np.nonzero((scores >= least) & (scores != _NONE))
    if not len(query):
        return best
    held, place = np.nonzero(best[0] != _NONE)
    query = np.concatenate([held, query])
    score = np.concatenate([best[0, held, place], scores[query[len(held) :], row]])
    ids = np.concatenate([best[1, held, place], own[row]])
    order = np.lexsort((ids, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    top = rank < k
    out = np.full_like(best, _NONE)
    out[:, query[top], rank[top]] = score[order[top]], ids[order[top]]
    return out


def _pass(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    table = queries.toArrow()  # about QUERY_BYTES at most
    found, usable = to_matrix(table["embedding"].combine_chunks()) if table.num_rows else (np.zeros((0, 0)), np.zeros(0, bool))
    ids = table["vec_id"].to_numpy()[usable].astype(np.int64)
    sc = vectors.sparkSession.sparkContext
    sent = sc.broadcast((ids, found))

    def local_lists(batches):
        """This task's k best scores and their vectors, for each block of queries."""
        ids, found = sent.value
        best = np.full((2, len(ids), k), _NONE)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                rows, usable = to_matrix(part["embedding"], found.shape[1])
                own = part["vec_id"].to_numpy(zero_copy_only=False)[usable].astype(np.int64)
                for low in range(0, len(ids), QUERY_ROWS):
                    block = slice(low, low + QUERY_ROWS)
                    scores = inner_products(found[block], rows)
                    scores[ids[block, None] == own] = _NONE
                    best[:, block] = _better(best[:, block], scores, own)
        for low in range(0, len(ids), QUERY_ROWS):
            scores, rows = best[:, low : low + QUERY_ROWS]
            yield pa.RecordBatch.from_pydict({"low": [low], "scores": [scores.tobytes()], "vectors": [rows.tobytes()]})

    def merge(batches):
        best: dict[int, np.ndarray] = {}
        for batch in batches:
            for low, scores in zip(batch["low"].to_pylist(), batch["scores"]):
                rows = np.frombuffer(scores.as_buffer(), np.int64).reshape(-1, k)
                best[low] = np.partition(np.concatenate([best[low], rows], axis=1), -k, axis=1)[:, -k:] if low in best else rows
        for low, rows in best.items():
            yield pa.RecordBatch.from_pydict({"low": [low], "scores": [rows.min(axis=1).tobytes()]})

    lists = checkpointed(vectors.mapInArrow(local_lists, "low long, scores binary, vectors binary"))
    cutoff = np.full(len(ids), _NONE)
    for row in lists.select("low", "scores").repartition("low").mapInArrow(merge, "low long, scores binary").collect():
        cutoff[row["low"] : row["low"] + QUERY_ROWS] = np.frombuffer(row["scores"], np.int64)  # one number per query
    cutoffs = sc.broadcast(cutoff)

    def reach(batches):
        for batch in batches:
            for low, *entries in zip(batch["low"].to_pylist(), batch["scores"], batch["vectors"]):
                scores, rows = (np.frombuffer(x.as_buffer(), np.int64).reshape(-1, k) for x in entries)
                at = np.nonzero((scores >= cutoffs.value[low : low + QUERY_ROWS, None]) & (scores != _NONE))
                columns = sent.value[0][low + at[0]], rows[at], scores[at]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

    return lists.mapInArrow(reach, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` its k best of ``vectors``.

    Both have vec_id and embedding.  The score is the inner product of floor(256 * x);
    ties go to the smaller vec_id.  Rows of ``vectors`` with the query's vec_id are left
    out, and so are vectors that are null or hold a null, NaN or infinite component, and
    null ids.  Vectors of different lengths are compared as if filled up with zeros.
    Queries that repeat a vec_id count once.  Other columns are ignored.
    """
    vectors, queries = (x.where("vec_id is not null").select("vec_id", "embedding") for x in (vectors, queries))
    queries = queries.dropDuplicates(["vec_id"])
    size = queries.agg(F.sum(8 * F.greatest(F.size("embedding"), F.lit(1)))).first()[0] or 0
    passes = -(-size // QUERY_BYTES) or 1
    group = F.pmod(F.xxhash64("vec_id"), F.lit(passes))
    found = reduce(DataFrame.union, (_pass(vectors, queries.where(group == i), k) for i in range(passes)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
