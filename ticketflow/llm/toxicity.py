"""Toxicity scores from a weighted lexicon.

Text is folded first: lower case, look-alike letters of other scripts and digits written
for letters become plain letters, punctuation becomes space. An Aho-Corasick automaton
then finds every lexicon entry at the start of a word in one pass. Weights add up, are set
against the length of the text and turned into a probability. Exception phrases cancel all
entries inside them.

The lexicon is learnt from labelled documents: entries are beginnings of words that occur
in far more toxic than other documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters of other scripts that look like a Latin one, and what they are read as.
LOOK_ALIKES = dict(zip("авеікмнорстухѕјαεικνορτυχ", "abeikmhopctyxsjaeikvoptux"))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "stupid simple", "not an idiot")
PREFIXES = range(3, 13)
# Plain numbers, whose digits stand for no letters.
_NUMBER = re.compile(r"\b\d+\b")


def _fold_table() -> dict[int, str]:
    table = {c: " " for c in range(128) if not chr(c).isalnum()}
    table |= {0xFF41 + k: chr(ord("a") + k) for k in range(26)}  # full-width letters
    return table | {ord(k): v for k, v in (LOOK_ALIKES | SUBSTITUTES).items()}


FOLD = _fold_table()


def fold(text: str) -> str:
    """Text as the lexicon spells it, with a space before every word."""
    return " " + _NUMBER.sub(" ", text.lower()).translate(FOLD)


@dataclass
class Lexicon:
    """Weighted word beginnings, and the curve from a text's weight to a probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-6.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        entries = {" " + term: (len(term) + 1, weight) for term, weight in self.weights.items()}
        entries |= {" " + phrase: (len(phrase) + 1, -1.0) for phrase in self.exceptions}
        found = ahocorasick.Automaton()
        for entry, value in entries.items():
            found.add_word(entry, value)
        found.make_automaton()
        return found


def features(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Logarithms of the matched weight, and of that weight per hundred words."""
    folded, best, excepted = fold(text), {}, []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length
        if weight < 0:
            excepted.append((start, end))
        else:
            best[start] = max(best.get(start, 0.0), weight)
    total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in excepted))
    return math.log1p(total), math.log1p(100 * total / (len(folded.split()) or 1))


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other documents hold each word beginning, added up per task."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update({w[:n] for w in set(fold(text).split()) for n in PREFIXES if n <= len(w)})
    terms = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(terms), 50_000):
        part = terms[at : at + 50_000]
        yield pd.DataFrame({"term": part, "toxic": [counts[1][t] for t in part], "other": [counts[0][t] for t in part]})


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a slight pull towards zero."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = np.diag([1e-3, 0.05, 0.05])
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull, x.T @ (y - p) - pull @ w)
    return tuple(w)


def learn_lexicon(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> Lexicon:
    """Learn from at most ``max_rows`` labelled documents, the first by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). An entry must occur in at least 1%
    of the toxic documents, three at least, and be 20 times as common there as elsewhere.
    Without toxic and other documents the lexicon is empty and every score is 0.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").select("text", "toxic")
    totals = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return Lexicon({}, curve=(-30.0, 0.0, 0.0))
    counts = rows.mapInPandas(_term_counts, "term string, toxic long, other long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = (F.col("toxic") + 0.5) / toxic / ((F.col("other") + 0.5) / other)
    # At most a hundred entries a document can pass the first bound: small at any size.
    kept = counts.where((F.col("toxic") >= max(3, 0.01 * toxic)) & (ratio >= 20)).select("term", F.log(ratio).alias("weight"))
    lexicon = Lexicon({r["term"]: r["weight"] for r in kept.collect()})
    seen = rows.select(text_features(F.col("text"), lexicon).alias("x"), "toxic").select("x.*", "toxic").toPandas()
    lexicon.curve = _fit_curve(seen[["weight", "density"]].to_numpy(), seen["toxic"].to_numpy(float))
    return lexicon


def text_features(text: Column, lexicon: Lexicon) -> Column:
    """The two ``features`` of a text, as struct ``weight, density``."""

    @F.pandas_udf("weight double, density double")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.DataFrame([features(t, automaton) for t in texts], columns=["weight", "density"], dtype=float)

    return found(text)


def score_documents(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, from 0 to 1, to the struct ``row`` of all input columns.

    A null or empty text has no matches and the lowest score.
    """
    base, weight, density = map(float, lexicon.curve)
    rows = documents.select(F.struct("*").alias("row"), text_features(F.coalesce("text", F.lit("")), lexicon).alias("x"))
    logit = base + weight * F.col("x.weight") + density * F.col("x.density")
    return rows.select("row", (1 / (1 + F.exp(-logit))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a third of them, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``documents`` with a lexicon learnt outside the held-out third."""
    lexicon = learn_lexicon(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = score_documents(documents, lexicon)
    return scored.select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Only the documents that score below ``threshold``, with their own columns."""
    lexicon = learn_lexicon(documents, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(documents, lexicon).where(F.col("score") < threshold).select("row.*")
