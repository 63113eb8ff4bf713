"""All stages from documents to packed sequences, on small made-up tables."""

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, mixed_epoch int, row string"


def write_tables(spark, folder, texts):
    rows = [(i, source, "en", len(text or ""), text, 7, "x") for i, (source, text) in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("!!" not in (text or ""))) for i, (_, text) in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def stage_results(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        yield docs


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    rng = random.Random(31)
    text = lambda n: " ".join("".join(rng.choices("abdeghmnu", k=5)) for _ in range(n))
    clean = [(rng.choice(["a", "b", None]), text(80)) for _ in range(200)]
    bad = [("a", text(80).upper().replace(" ", "!! ")) for _ in range(40)]
    copies = [("b", clean[i][1].upper().lower()) for i in range(30)]
    near = [("b", clean[i][1] + " " + text(3)) for i in range(50, 70)]
    write_tables(spark, scratch, clean + bad + copies + near + [("a", None), ("a", "")])
    good, exact, alike, mixed, packed = stage_results(spark, scratch)
    ids = lambda docs: {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert not ids(good) & set(range(200, 240)) and len(ids(good) & set(range(200))) >= 195
    assert not any(i + 240 in ids(exact) and i in ids(exact) for i in range(30))
    assert ids(good) & set(range(30, 200)) <= ids(exact)
    assert not any(i + 220 in ids(alike) and i in ids(alike) for i in range(50, 70))
    assert ids(alike) & set(range(200)) == ids(exact) & set(range(200))
    assert good.columns == exact.columns == alike.columns == mixed.columns and ids(mixed) <= ids(alike)
    assert mixed.where("mixed_epoch <> 7 OR row <> 'x'").isEmpty()
    times = Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    assert 1 < max(times.values()) <= 2
    starts = packed.where("start = 0").groupBy("doc_id").count()
    assert {r["doc_id"]: r["count"] for r in starts.collect()} == times
    assert packed.agg(F.sum("length")).first()[0] == packed.where("start = 0").agg(F.sum("doc_tokens")).first()[0]


def test_no_documents(spark, scratch):
    write_tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
