"""Exact duplicate texts, found by sorting the contents.

Spark samples splitters, range-partitions the case-folded texts by their first
characters and sorts each range externally, so equal texts become neighbours
and are compared in full.  Groups of copies that are large for one task are cut
into pieces first; the pieces' results are joined again through a table of at
most ``MAX_SHARES`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldvisits.llm.components import checkpointed
from fieldvisits.llm.text import fold_case, text_or_empty

#: A group of copies with more than one in MAX_SHARES of all rows is cut into pieces
#: of about that size; there can be fewer than MAX_SHARES such groups.
MAX_SHARES = 1024
#: Characters of a text that the sampled splitters hold.
SPLITTER_CHARS = 32


def mark_copies(docs: DataFrame, keep_largest: bool = False, with_row: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of ``docs`` (doc_id, text).

    Texts are equal when they are the same after A-Z became a-z; null counts as
    empty, and empty texts equal each other.  Of each group one row is kept, the
    one with the smallest doc_id or, with ``keep_largest``, the largest.  If that
    doc_id is repeated in the group one of its rows is kept; null ids are kept
    only where a group has no other.  With ``with_row`` the input row comes along in a
    struct ``row``; otherwise other columns are ignored.
    """
    row = [F.struct(*docs.columns).alias("row")] if with_row else []
    carried = ["row"] if with_row else []
    rows = docs.select("doc_id", fold_case(text_or_empty()).alias("body"), *row)
    rows = rows.withColumn("digest", F.xxhash64("body"))
    share = max(1, docs.count() // MAX_SHARES)
    large = rows.groupBy("digest").count().where(F.col("count") > share)
    large = large.select("digest", F.ceil(F.col("count") / share).alias("pieces"))

    rows = rows.join(F.broadcast(large), "digest", "left").select(
        "doc_id",
        "body",
        "digest",
        F.substring("body", 1, SPLITTER_CHARS).alias("head"),
        F.coalesce("pieces", F.lit(1)).alias("pieces"),
        F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(0)).alias("piece"),
        *carried,
    )
    ranges = ["head", "digest", "piece"]
    best = F.desc_nulls_last("doc_id") if keep_largest else F.asc_nulls_last("doc_id")
    equal = Window.partitionBy(*ranges, "body").orderBy(best)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pick = F.max if keep_largest else F.min
    marked = rows.repartitionByRange(*ranges).select(
        "doc_id",
        pick("doc_id").over(whole).alias("keep_id"),
        F.count("*").over(whole).alias("group_size"),
        (F.row_number().over(equal) == 1).alias("first"),
        (F.col("pieces") > 1).alias("cut"),
        F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"),
        *carried,
    )
    marked = checkpointed(marked)

    joined = (
        marked.where("cut and first")
        .groupBy("text_sha256")
        .agg(pick("keep_id").alias("all_keep"), F.sum("group_size").alias("all_size"))
    )
    keep_id = F.when(F.col("cut"), F.col("all_keep")).otherwise(F.col("keep_id"))
    return marked.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("first") & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
        *carried,
    )
