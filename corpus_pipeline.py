"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and is written as
Parquet before the next one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldvisits.llm.exact_dedup import mark_copies
from fieldvisits.llm.jaccard_join import similar_documents
from fieldvisits.llm.jobs import default_tokenizer
from fieldvisits.llm.mixing import mix_sources
from fieldvisits.llm.packing import pack_documents
from fieldvisits.llm.quality import resample
from fieldvisits.llm.tables import table
from fieldvisits.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike those labelled good; empty texts count as neutral."""
    return resample(docs, table(spark, folder, "labels")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts (null and empty texts are equal)."""
    return mark_copies(docs, with_row=True).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies (5-word shingles, similarity 0.8).

    Rows that share a doc_id stay or go together.
    """
    groups = similar_documents(docs, percent=80, shingle_words=5)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["kept_id"]), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights: a document stays out, in once or in once per epoch.

    A document that the mix takes in part counts by the nearest whole number; texts
    without words stay in once.
    """
    epochs = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max(epochs).alias("mixed_epochs"))
    taken = taken.where("mixed_epochs > 0")
    rows = docs.join(taken, docs["doc_id"].eqNullSafe(taken["mixed_id"]))
    whole = F.struct(*(docs[c] for c in docs.columns))
    return rows.select(F.explode(F.array_repeat(whole, taken["mixed_epochs"])).alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; returns the packed pieces."""
    docs, out = table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
