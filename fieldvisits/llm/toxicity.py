"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits written for letters
still match.  An Aho-Corasick automaton then finds all terms in one pass; terms
inside an ordinary phrase don't count.  The weights of what is found, by
themselves and per word of the text, give the score.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvisits.llm.components import checkpointed
from fieldvisits.llm.tables import bounded_sample

#: Letters of other scripts and digits, each with the letter it is read as.  ``l`` and ``1``
#: both stand for ``i``, since ``1`` is written for either.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "ν": "v", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "l": "i",
}
_FOLD = str.maketrans(LOOK_ALIKES)
_TERM = re.compile(r"[^\W_]{3,}")

#: Ordinary phrases in which a term of the lexicon is harmless.
ORDINARY_PHRASES = ("clown fish", "circus clown", "trash can", "trash bag", "trash collection", "pond scum")
#: The lexicon and the score are fitted on at most this many labelled documents.
TRAINING_ROWS = 20_000
#: Labelled documents that must hold a term, and how surely it must lean to toxic ones
#: (standard errors of its log odds).
LEAST_DOCUMENTS = 5
LEAST_LEANING = 3.0


class Model(NamedTuple):
    weights: dict[str, float]
    factors: tuple[float, float, float]
    phrases: tuple[str, ...]


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


def matcher(model: Model):
    """A function from text to (weight found, weight found per 100 words)."""
    terms = ahocorasick.Automaton()
    for term, weight in model.weights.items():
        terms.add_word(term, (len(term), weight))
    for phrase in model.phrases:
        terms.add_word(fold(phrase), (len(phrase), None))
    terms.make_automaton()

    def measure(text: str) -> tuple[float, float]:
        text = fold(text)
        found = []
        for last, (length, weight) in terms.iter(text) if len(terms) else ():
            start = last - length + 1
            if not (text[start - 1 : start].isalnum() or text[last + 1 : last + 2].isalnum()):
                found.append((start, last, weight))
        if not found:
            return 0.0, 0.0
        ordinary = [(a, b) for a, b, weight in found if weight is None]
        total = sum(w for a, b, w in found if w is not None and not any(x <= a and b <= y for x, y in ordinary))
        return total, 100 * total / (text.count(" ") + 1)

    return measure


def _features(measured) -> np.ndarray:
    pairs = np.log1p(np.array(measured, float).reshape(-1, 2))
    return np.column_stack([np.ones(len(pairs)), pairs])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (p - y) + 0.1 * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, phrases: Sequence[str] = ORDINARY_PHRASES, most_rows: int = TRAINING_ROWS) -> Model:
    """A lexicon and its score from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) names.

    Uses about ``most_rows`` labels at most, drawn by a hash of doc_id, and each distinct
    text once; null texts and labels are left out.  Without both labels the lexicon is empty.
    """
    known = bounded_sample(labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")), most_rows)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = checkpointed(rows.select("text", "toxic", F.xxhash64("text").alias("order")).dropDuplicates(["order"]))

    def terms(batches):
        for batch in batches:
            held = [set(_TERM.findall(fold(text))) for text in batch["text"].to_pylist()]
            toxic = np.repeat(batch["toxic"].to_numpy(), [len(x) for x in held])
            yield pa.RecordBatch.from_pydict({"term": pa.array([t for x in held for t in x], pa.string()), "toxic": pa.array(toxic, pa.int32())})

    totals = rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    weights: dict[str, float] = {}
    if all(totals):
        # log odds of a term with half a document added to each count, and their standard error
        hit, miss = F.col("hit") + 0.5, F.col("miss") + 0.5
        odds = F.log(hit / (totals[0] + 1 - hit)) - F.log(miss / (totals[1] + 1 - miss))
        found = (
            rows.select("text", "toxic")
            .mapInArrow(terms, "term string, toxic int")
            .groupBy("term")
            .agg(F.count_if(F.col("toxic") == 1).alias("hit"), F.count_if(F.col("toxic") == 0).alias("miss"))
            .where(F.col("hit") + F.col("miss") >= LEAST_DOCUMENTS)
            .select("term", odds.alias("weight"), (odds / F.sqrt(1 / hit + 1 / miss)).alias("leaning"))
            .where(F.col("leaning") >= LEAST_LEANING)
        )
        weights = {row["term"]: row["weight"] for row in found.collect()}  # terms of about most_rows documents at most
    model = Model(weights, (0.0, 0.0, 0.0), tuple(phrases))
    scores = _measured(rows, model, "toxic", "int").collect()  # about most_rows rows of numbers at most
    if not scores:
        return model
    w = _logistic(_features([(r["total"], r["density"]) for r in scores]), np.array([r["toxic"] for r in scores], float))
    return model._replace(factors=tuple(map(float, w)))


def _measured(docs: DataFrame, model: Model, key: str, kind: str) -> DataFrame:
    def run(batches):
        measure = matcher(model)
        for batch in batches:
            pairs = np.array([measure(text or "") for text in batch["text"].to_pylist()], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], [key, "total", "density"])

    return docs.select(key, "text").mapInArrow(run, f"{key} {kind}, total double, density double")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text): 0 to 1, higher is more toxic.

    Only the text is looked at; null counts as empty, and empty texts score like any text
    without a term of the lexicon.  Other columns are ignored.
    """
    const, total, density = model.factors
    level = F.lit(const) + total * F.log1p("total") + density * F.log1p("density")
    return _measured(docs, model, "doc_id", "long").select("doc_id", (1 / (1 + F.exp(-level))).alias("score"))
