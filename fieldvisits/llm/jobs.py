"""The corpus operators with production settings, over a folder of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldvisits.llm import toxicity
from fieldvisits.llm.exact_dedup import mark_copies
from fieldvisits.llm.jaccard_join import similar_documents
from fieldvisits.llm.mixing import mix_sources
from fieldvisits.llm.packing import pack_documents
from fieldvisits.llm.passages import shared_passages
from fieldvisits.llm.pii import find_personal_data
from fieldvisits.llm.quality import resample
from fieldvisits.llm.secret_scan import document_findings, update_ledger
from fieldvisits.llm.tables import table
from fieldvisits.llm.top_k import nearest
from fieldvisits.session import shared_folder


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: 4-word shingles, similarity 0.85 or more."""
    return similar_documents(table(spark, folder, "documents"), percent=85, shingle_words=4)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts; the newest document (largest id) stays."""
    return mark_copies(table(spark, folder, "documents"), keep_largest=True)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of 1.5 times the corpus."""
    return mix_sources(table(spark, folder, "documents")).drop("source")


def _span_summary(kinds: Sequence[str]) -> list[Column]:
    """Counts per kind, a digest of these kinds' spans, and all spans as text."""
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *wanted: F.filter("findings", lambda s: s["kind"].isin(*wanted))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(line(of(*kinds)).cast("binary"), 256).alias("base_sha256"), line(F.col("findings")).alias("spans")]


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document.  The ledger in the shared folder remembers scanned contents for later runs."""
    docs = table(spark, folder, "documents")
    ledger = update_ledger(docs, f"{shared_folder(spark)}/fieldvisits/secret_ledger")
    return document_findings(docs, ledger).select("doc_id", *_span_summary(["assign", "access", "hex"]))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; ``scores`` says how sure each span is."""
    found = find_personal_data(table(spark, folder, "documents"))
    scores = F.transform("findings", lambda s: F.round(s["score"], 2).cast("string"))
    return found.select("doc_id", *_span_summary(["email", "ip", "card", "phone"]), F.array_join(scores, ",").alias("scores"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score per document, learned without the fifth of documents held out for measuring it."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents kept by importance resampling towards those labelled as good."""
    docs = table(spark, folder, "documents")
    return resample(docs, table(spark, folder, "labels")).select("doc_id", "log_weight")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    packed = pack_documents(table(spark, folder, "documents"), default_tokenizer())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of 50 words that documents share, word for word or nearly so."""
    return shared_passages(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def default_tokenizer() -> str:
    """The tokenizer file that the packing jobs use, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
