"""Secrets in texts, scanned once per content and rule version.

Every text is addressed by the SHA-256 of its content.  A ledger remembers which
(blob, rule, version) have been scanned and what was found, so a later run scans
only new contents and new rule versions; findings join back to every document
that holds the content.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldvisits.llm.text import text_or_empty


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0


# The runs of `access` and `hex` are matched greedily from their start, so a least length
# inside the pattern finds the same spans as dropping short matches, in fewer steps.
RULES = (
    Rule("assign", 1, r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)
SPANS = "array<struct<start:bigint,end:bigint>>"
LEDGER = f"blob string, kind string, version int, spans {SPANS}"


def match_spans(text: Column, rule: Rule) -> Column:
    """Code point spans of the leftmost non-overlapping matches of a rule.

    Splitting a text at its matches leaves what lies between them; the lengths of
    these parts and of the matches add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(found, F.length).alias("width"),
        F.transform(groups, F.length).alias("held"),
    )
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["width"], F.lit(0))  # the last part has no match behind it
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["held"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(parts, begin, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def scan_new_blobs(docs: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows (blob, kind, version, spans) for the texts of ``docs`` (text).

    Each distinct content is scanned once, with the rule versions that ``ledger``
    does not hold for it.  Contents without a finding get rows with empty spans.
    """
    blobs = docs.select(blob_id().alias("blob"), text_or_empty().alias("text")).dropDuplicates(["blob"])
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
    scans = []
    for rule in rules:
        key = F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        entry = F.struct(key["kind"].alias("kind"), key["version"].alias("version"), match_spans(F.col("text"), rule).alias("spans"))
        known = F.lit(False) if ledger is None else F.coalesce(F.array_contains("seen", key), F.lit(False))
        scans.append(F.when(~known, entry))
    return blobs.select("blob", F.explode(F.array_compact(F.array(*scans))).alias("scan")).select("blob", "scan.*")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger stored at ``path``, empty if there is none yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def update_ledger(docs: DataFrame, path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the contents of ``docs`` that the ledger at ``path`` does not know, append what
    was found, and return the whole ledger.

    Two runs at once may both scan a content; that repeats its rows, not its findings.
    """
    spark = docs.sparkSession
    scan_new_blobs(docs, read_ledger(spark, path), rules).write.mode("append").parquet(path)
    return read_ledger(spark, path)


def blob_id() -> Column:
    return F.sha2(text_or_empty().cast("binary"), 256)


def document_findings(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, findings) for each row of ``docs``: all (kind, start, end) of its content.

    Findings of other than the given rule versions are left out; they are in order of
    start, then of the rules.  A null text counts as empty and has none.
    """
    rank = reduce(lambda out, x: F.when((F.col("kind") == x[1].kind) & (F.col("version") == x[1].version), x[0]).otherwise(out), enumerate(rules), F.lit(None))
    found = ledger.where(F.size("spans") > 0).withColumn("rank", rank).where("rank is not null")
    found = found.groupBy("blob").agg(
        F.array_sort(F.flatten(F.collect_set(F.expr("transform(spans, s -> struct(s.start, rank, s.end, kind))")))).alias("found")
    )
    findings = F.expr("transform(coalesce(found, array()), f -> struct(f.kind as kind, f.start as start, f.end as end))")
    return docs.select("doc_id", blob_id().alias("blob")).join(found, "blob", "left").select("doc_id", findings.alias("findings"))
