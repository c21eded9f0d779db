"""Document quality: text measures and a short-circuit cascade of rules.

All of it is DataFrame expressions within one row, without a shuffle. The verdict is a
chain of ``CASE WHEN``: a rule runs only on documents that passed the ones before it, so
the order matters for speed alone. It comes from a small sample, on which each rule is
timed and its rejections counted: the rule that rejects most per second goes first.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.sources.tables import new_run_folder

SPACE = r"[ \t-\r]"
# Scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _times(text: str | Column, pattern: str) -> Column:
    """Characters of ``text`` that match a character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def words_read() -> Column:
    """``n_words``, and a word for every three letters of a script without spaces.

    Letters are only looked at where words are so long that there may be such a script.
    """
    unspaced = (_times("body", UNSPACED) / 3).cast("long")
    return F.when(F.length("body") > 15 * F.col("n_words"), F.col("n_words") + unspaced).otherwise(F.col("n_words"))


def keep_rules() -> dict[str, Column]:
    """Each rule is true for a document worth keeping; it reads ``body`` and ``n_words``."""
    words = words_read()
    lines = F.split("body", "\n")
    return {
        "few symbols": _share(_times("body", r"[#*$%&|<>{}\[\]~^=\\]"), words) <= 0.4,
        "not shouted": _share(_times("body", r"\p{Lu}"), _times("body", r"\p{L}")) <= 0.5,
        "mostly letters": _share(_times("body", r"[\p{L}\p{M}]"), F.length(F.regexp_replace("body", f"{SPACE}+", ""))) >= 0.6,
        "normal words": _share(F.length("body"), words).between(2.5, 25),
        "few exclamations": _share(_times("body", "!"), words) <= 0.5,
        "lines differ": _share(F.size(F.array_distinct(lines)), F.size(lines)) >= 0.3,
    }


def with_measures(documents: DataFrame) -> DataFrame:
    """Add the word, symbol and repetition measures of ``text`` (null: no words).

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one), and
    ``n_repeat_words``: words in three-word windows that occur at least twice.
    """
    # One column that no other can clash with; every step adds to it.
    body = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(body, f"{SPACE}+"), lambda w: w != "")
    steps = documents.select(F.struct("*").alias("row"), body.alias("body"), words.alias("words"))
    at = F.sequence(F.lit(0), F.size("words") - 3)
    windows = F.transform(
        at, lambda i: F.struct(F.xxhash64(*(F.get("words", i + k) for k in range(3))).alias("hash"), i.alias("at"))
    )
    few = F.size("words") < 4
    steps = steps.select(
        "row", "body", F.size("words").cast("long").alias("n_words"),
        F.when(~few, F.sort_array(windows)).alias("windows"),
    )
    same = F.transform(
        "windows",
        lambda w, k: F.when(
            F.coalesce(F.get("windows", k - 1)["hash"] == w["hash"], F.lit(False))
            | F.coalesce(F.get("windows", k + 1)["hash"] == w["hash"], F.lit(False)),
            w["at"],
        ),
    )
    steps = steps.select("row", "body", "n_words", F.sort_array(F.array_compact(same)).alias("repeats"))
    # Each repeated window adds the words up to the next one, three at most.
    covered = F.aggregate(
        F.transform("repeats", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("repeats", k + 1) - p, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    lines = F.filter(F.split("body", "\n"), lambda line: F.length(F.regexp_replace(line, f"{SPACE}+", "")) > 0)
    return steps.select(
        "row",
        "body",
        "n_words",
        F.length(F.regexp_replace("body", f"{SPACE}+", "")).cast("long").alias("word_chars"),
        _times("body", r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    ).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")


def ordered_rules(documents: DataFrame, rules: dict[str, Column], sample_rows: int = 1000) -> list[str]:
    """Rule names, most rejections per second first, measured on ``sample_rows`` rows."""
    body = F.coalesce("text", F.lit(""))
    sample = documents.limit(sample_rows).select(
        body.alias("body"), F.size(F.filter(F.split(body, f"{SPACE}+"), lambda w: w != "")).alias("n_words")
    )
    folder = new_run_folder(documents.sparkSession, "quality")
    sample.write.parquet(folder)
    sample = documents.sparkSession.read.parquet(folder)
    gain = {}
    for name, keeps in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(~keeps)).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=gain.get, reverse=True)


def judged_documents(documents: DataFrame, words: Column | None = None) -> DataFrame:
    """The measures with the verdict: ``row`` (all input columns), ``base_failed``, ``kept``.

    The base rule wants 50 words or more, at most half of them in repeated windows; the
    cascade then judges what passed. ``words`` is the count that the rule goes by, ``n_words``
    if not given. A null text has no words and fails.
    """
    rules = keep_rules()
    base_failed = ((F.col("n_words") if words is None else words) < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False)
    for name in ordered_rules(documents, rules):
        verdict = verdict.when(~rules[name], False)
    return with_measures(documents).withColumn("base_failed", base_failed).withColumn("kept", verdict.otherwise(True))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """Only the documents that pass, with their own columns.

    Texts in scripts without spaces are measured by their letters, so that good ones stay.
    Null and empty texts go, and an empty table stays empty.
    """
    # A plain filter would be pushed below the measures, which then run once per word.
    kept = F.explode_outer(F.when(F.col("kept"), F.array("row"))).alias("row")
    return judged_documents(documents, words_read()).select(kept).where(F.col("row").isNotNull()).select("row.*")


def quality_report(documents: DataFrame) -> DataFrame:
    """Measures and verdict per row of ``documents``."""
    return judged_documents(documents).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
