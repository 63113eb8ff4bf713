"""Mixing sources to target weights by distributed prefix sums.

Each document gets a random but repeatable sort key.  Within its source, the
documents are range-partitioned by key and sorted; the words in earlier ranges
plus those earlier in its own range say where a document begins on the source's
line of words.  The mix walks along that line, round and round, and stops after
exactly the source's target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldvisits.llm.components import checkpointed
from fieldvisits.llm.text import WORD, text_or_empty

#: Key ranges per source (a power of two), so that no source is sorted by one task.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to (source, source_size): how many words each source gives.

    Sources in code point order, null last, weigh ``weights``, repeating.  Together
    they give ``share`` times all words; a source stops at ``most_epochs`` times its
    own words and the others share the excess by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("rank", F.row_number().over(by_name) - 1).withColumn("weight", weight.cast("double"))
    rows = rows.withColumn("cap", F.col("source_size") * float(most_epochs))
    # Sources are filled to their caps in order of cap per weight.  `level` is the share per
    # weight if exactly the sources before this one are full.
    full = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before, everything = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / others)
    final = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("cap", final * F.col("weight"))  # least() skips the null of a mix with all sources full
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for each row of ``docs`` (doc_id, text, source).

    ``size`` counts the words of the text (null: 0) and ``taken`` those that the mix
    takes, repeats counted: whole epochs of the source, then its first documents by
    random key, the last of them in part.  The same rows and seed give the same
    result.  Rows that repeat another are taken on their own account; a null source is
    a source.  Other columns are ignored.
    """
    text = text_or_empty()
    rows = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"),  # joins and groups like any other name
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", text, F.lit(seed)).alias("key"),
    )
    rows = checkpointed(rows.withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS)))

    ranges = rows.groupBy("name", "range").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("name", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("range_start"))
    sizes = rows.groupBy("name").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_epochs)
    targets = targets.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), "source_size", "target"
    )

    order = Window.partitionBy("name", "range").orderBy("key", "doc_id", "size")
    start = F.col("range_start") + F.coalesce(
        F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    quota = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0)
    rest = quota - epochs * F.col("source_size") - F.col("start")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return (
        rows.join(ranges.join(targets, "name"), ["name", "range"])
        .withColumn("start", start)
        .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )
