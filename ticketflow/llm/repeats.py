"""Removal of long passages that occur more than once, to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else.

Windows of that length are first sorted into groups that can hold equal ones: each window
belongs to the smallest hash of the short strings inside it, and neighbouring windows with
the same one form a segment. Segments whose hash occurs once are unique and go no further,
and equal segments are handled once.

In a group, the answer comes from the Burrows-Wheeler transform of its segments. Common
prefixes of neighbouring suffixes are found by increasing length: extending all intervals
one letter backwards turns every border of length n into borders of length n + 1. After
``length`` steps, the borders still missing are between suffixes that share at least that
much, which are the repeated strings.

A group too large for one task, such as a common sentence in very many surroundings, is
split before that: equal windows hold the common string at the same place, so windows are
told apart by that place and by the bytes around it, more finely until every group fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.quality import UNSPACED
from ticketflow.sources.tables import new_run_folder

LENGTH = 400
# No longer than 51 words of running text, which take 230 bytes or more.
OVER_50_WORDS = 230
GRAM = 64
CHUNK = 1 << 20
LONGEST_RUN = 1024
GROUP_BYTES = 1 << 20
# The transform needs about 60 times this much memory.
LARGEST_GROUP = 4 << 20
_LETTERS = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_UNSPACED = regex.compile(UNSPACED)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position, by doubling."""
    hashes, size = _LETTERS[data], 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + hashes[size:]
        size *= 2
    return _mixed(hashes)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def segments(text: bytes, length: int = LENGTH) -> list[tuple[int, int, int, int]]:
    """Runs of windows with the same smallest hash: hash, first window, end, occurrences.

    The last figure counts how often that short string occurs in this part of the text, so
    that a passage which only repeats itself is seen as well.
    """
    found = []
    for at in range(0, len(text) - length + 1, CHUNK):
        hashes = _gram_hashes(np.frombuffer(text[at : at + CHUNK + length - 1], np.uint8))
        least = _window_minimum(hashes, length - GRAM + 1)
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        ends = np.r_[starts[1:], len(least)]
        names = np.unique(least[starts])
        table = np.zeros(1 << 16, bool)
        table[names >> np.uint64(48)] = True
        close = hashes[table[hashes >> np.uint64(48)]]
        place = np.minimum(np.searchsorted(names, close), len(names) - 1)
        times = np.bincount(place[names[place] == close], minlength=len(names))[np.searchsorted(names, least[starts])]
        for name, a, b, n in zip(least[starts].astype(np.int64).tolist(), starts.tolist(), ends.tolist(), times.tolist()):
            found += [(name, at + s, at + min(b, s + LONGEST_RUN), n) for s in range(a, b, LONGEST_RUN)]
    return found


def _suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Positions in the order of the ``length`` bytes (or more) from each, wrapping round."""
    many = len(data)
    key = np.zeros(many, np.uint64)
    for k in range(7):
        key = (key << np.uint64(8)) | np.roll(data, -k).astype(np.uint64)
    size, bits = 7, many.bit_length()
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(many, np.uint64)
        rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]], dtype=np.uint64)
        if size >= length or rank[order[-1]] == many - 1:
            return order
        # As many ranks side by side as a key has room for.
        key = rank
        for k in range(1, 64 // bits):
            key = (key << np.uint64(bits)) | np.roll(rank, -k * size)
        size *= 64 // bits


def repeated_starts(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the ``length`` bytes from each position also start elsewhere in ``data``."""
    many = len(data)
    order = _suffix_order(data, length)
    before = data[order - 1]
    # Rows by the letter before them: row ``target`` starts with it and goes on as ``row``.
    row = np.argsort(before, kind="stable").astype(np.int32)
    letters = before[row]
    fresh = np.flatnonzero(np.r_[True, letters[1:] != letters[:-1]]).astype(np.int32)
    missing = np.ones(many, bool)
    missing[fresh] = False
    target = np.flatnonzero(missing).astype(np.int32)
    above, own = row[target - 1], row[target]
    # Most borders come from two adjacent rows, so only one border can lead to each of them.
    adjacent = own == above + 1
    follower = np.full(many, -1, np.int32)
    follower[own[adjacent]] = target[adjacent]
    target, above, own = target[~adjacent], above[~adjacent], own[~adjacent]
    for _ in range(1, length):
        if not len(fresh):
            break
        if len(fresh) * 64 > many:
            passed = np.zeros(many, np.int32)
            passed[fresh] = 1
            passed = np.cumsum(passed, dtype=np.int32)
            split = passed[own] > passed[above]
        else:
            split = np.searchsorted(fresh, own, side="right") > np.searchsorted(fresh, above, side="right")
        led_to = follower[fresh]
        fresh = np.sort(np.concatenate([led_to[led_to >= 0], target[split]]))
        missing[fresh] = False
        target, above, own = target[~split], above[~split], own[~split]
    left = np.flatnonzero(missing)
    repeated = np.zeros(many, bool)
    repeated[order[left]] = repeated[order[left - 1]] = True
    return repeated


def _ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _repeats_in_group(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Ranges of repeated windows in each segment of a group."""
    # The byte 255 never occurs in UTF-8, so no match crosses it.
    parts = [np.frombuffer(s + b"\xff", np.uint8) for s in rows["bytes"]]
    repeated = repeated_starts(np.concatenate(parts), length)
    out, at = [], 0
    for part in parts:
        out.append(_ranges(repeated[at : at + len(part) - length]))
        at += len(part)
    return pd.DataFrame({"segment": rows["segment"].to_numpy(), "ranges": out})


def _split(batches: Iterator[pd.DataFrame], length: int, width: int) -> Iterator[pd.DataFrame]:
    """Parts of segments whose windows can only equal windows of the same ``name``.

    The windows of a part start at most ``width`` places apart before the same ``anchor``,
    the string that their group has in common, and share all bytes but ``width`` - 1.
    """
    for batch in batches:
        for at in range(0, len(batch), 64):
            parts = []
            for segment, anchor, data in batch.iloc[at : at + 64][["segment", "anchor", "bytes"]].itertuples(index=False):
                places = np.flatnonzero(_gram_hashes(np.frombuffer(data, np.uint8)).astype(np.int64) == anchor)
                starts = np.arange(len(data) - length + 1)
                place = places[np.searchsorted(places, starts)]
                step = (place - starts) // width
                first = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(step) != 0)])
                for a, b in zip(first.tolist(), [*first[1:].tolist(), len(starts)]):
                    shared = int(place[a] - step[a] * width)
                    digest = hashlib.blake2b(b"%d " % step[a] + data[shared : shared + length - width + 1], digest_size=8)
                    parts.append((segment, a, int.from_bytes(digest.digest(), "little", signed=True), anchor, data[a : b + length - 1]))
            yield pd.DataFrame(parts, columns=["owner", "at", "name", "anchor", "bytes"])


def _repeated_windows(pieces: DataFrame, length: int, width: int, folder: str) -> DataFrame:
    """The windows ``a`` to ``b`` of each ``owner`` that also occur elsewhere.

    ``pieces`` are parts of the owners from their place ``at``. Equal windows have the same
    ``name`` and hold the string with the hash ``anchor``, the least of all in them. Groups
    too large for one task are split by half the ``width``; at 1, a group's windows are equal.
    """
    spark = pieces.sparkSession
    pieces.withColumn("segment", F.md5("bytes")).write.parquet(f"{folder}/segments")
    pieces = spark.read.parquet(f"{folder}/segments")
    distinct = pieces.groupBy("name", "anchor", "segment").agg(F.first("bytes").alias("bytes"), F.count("*").alias("times"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    sizes = distinct.groupBy("name").agg(F.sum(F.octet_length("bytes")).alias("size"))
    total, largest = sizes.agg(F.sum("size"), F.max("size")).first()
    groups = (total or 0) // GROUP_BYTES + 1
    sized = distinct.join(sizes, "name")
    usual = sized.where(F.col("size") <= LARGEST_GROUP).withColumn("group", F.pmod(F.xxhash64("name"), F.lit(groups)))
    ranges = usual.select("group", "segment", "bytes").groupBy("group").applyInPandas(
        lambda rows: _repeats_in_group(rows, length), "segment string, ranges array<struct<a int, b int>>"
    )
    if (largest or 0) > LARGEST_GROUP and width > 1:
        large = sized.where(F.col("size") > LARGEST_GROUP).select("segment", "anchor", "bytes")
        parts = large.mapInPandas(
            lambda batches: _split(batches, length, width // 2), "owner string, at int, name long, anchor long, bytes binary"
        )
        _repeated_windows(parts, length, width // 2, f"{folder}/split").write.parquet(f"{folder}/large")
        found = spark.read.parquet(f"{folder}/large").groupBy(F.col("owner").alias("segment"))
        ranges = ranges.union(found.agg(F.collect_list(F.struct("a", "b")).alias("ranges")))
    whole = distinct.where("times > 1").select("segment", F.lit(True).alias("whole")).distinct()
    ranges = ranges.join(whole, "segment", "left_anti")

    owners = pieces.select("segment", "owner", "at", (F.octet_length("bytes") - length + 1).alias("windows"))
    partly = owners.join(ranges.where(F.size("ranges") > 0), "segment").select("owner", "at", F.inline("ranges"))
    partly = partly.select("owner", (F.col("at") + F.col("a")).alias("a"), (F.col("at") + F.col("b")).alias("b"))
    wholly = owners.join(whole, "segment").select("owner", F.col("at").alias("a"), (F.col("at") + F.col("windows")).alias("b"))
    return partly.union(wholly)


def _words(passage: bytes) -> int:
    """Words of a passage, also those cut in two, and one for three letters without spaces."""
    text = passage.decode("utf-8", "ignore")
    return len(text.split()) + len(_UNSPACED.findall(text)) // 3


def _without(text: Column, ranges: Column, length: int, whole_characters: bool, over_words: int) -> Column:
    """Struct of the bytes left after removal, how many went, and in how many runs.

    Runs of no more than ``over_words`` words stay. With ``whole_characters``, what is left
    of a character cut in two is not kept.
    """

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, found):
            data, runs = text.encode("utf-8", "replace"), []
            for a, b in sorted((r["a"], r["b"] + length - 1) for r in own) if own is not None else ():
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], b)
                else:
                    runs.append([a, b])
            if over_words:
                runs = [(a, b) for a, b in runs if _words(data[a:b]) > over_words]
            kept = [data[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(data)])]
            if whole_characters and runs:
                kept = [part.decode("utf-8", "ignore").encode() for part in kept]
            out.append((b"".join(kept), sum(b - a for a, b in runs), len(runs)))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    return cut(text, ranges)


def remove_repeats(
    documents: DataFrame, length: int = LENGTH, whole_characters: bool = False, over_words: int = 0
) -> DataFrame:
    """Cut every passage of ``length`` bytes or more that occurs twice, all copies of it.

    With ``over_words``, only passages of more words than that are cut.

    Returns the struct ``row`` of all input columns, ``n_bytes``, and the struct ``cut``:
    ``kept`` (binary), ``n_removed`` and ``n_spans``. A null text counts as empty. Texts
    shorter than ``length``, which is ``GRAM`` at least, stay as they are.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM} bytes, not {length}")
    spark = documents.sparkSession
    folder = new_run_folder(spark, "repeats")
    text = F.coalesce("text", F.lit(""))
    node = F.md5(text.cast("binary"))

    @F.pandas_udf("array<struct<name long, a int, b int, times int>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([segments(t.encode("utf-8", "replace"), length) for t in texts])

    long_enough = documents.select(node.alias("node"), text.alias("text")).where(F.octet_length("text") >= length)
    long_enough.select("node", found("text").alias("runs")).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs").groupBy("node").agg(F.first("runs").alias("runs"), F.count("*").alias("copies"))
    # Of a text with copies, everything is repeated; its segments still count for others.
    runs = runs.select("node", "copies", F.inline("runs"))
    shared = runs.groupBy("name").agg(F.sum("times").alias("times")).where("times > 1").select("name")
    wanted = runs.join(shared, "name").groupBy("node").agg(F.collect_list(F.struct("name", "a", "b")).alias("runs"))

    texts = long_enough.join(wanted, "node").groupBy("node").agg(F.first("text").alias("text"), F.first("runs").alias("runs"))
    pieces = texts.select("node", F.col("text").cast("binary").alias("data"), F.inline("runs")).select(
        F.col("node").alias("owner"), F.col("a").alias("at"), "name", F.col("name").alias("anchor"),
        F.substring("data", F.col("a") + 1, F.col("b") - F.col("a") + length - 1).alias("bytes"),
    )
    repeated = _repeated_windows(pieces, length, length, folder)
    copied = runs.where("copies > 1").select("node", "a", "b")
    spans = repeated.union(copied).groupBy(F.col("owner").alias("node")).agg(
        F.collect_list(F.struct("a", "b")).alias("ranges")
    )
    rows = documents.select(F.struct("*").alias("row"), text.alias("body"), node.alias("node")).join(spans, "node", "left")
    return rows.select(
        "row",
        F.octet_length("body").cast("long").alias("n_bytes"),
        _without(F.col("body"), F.col("ranges"), length, whole_characters, over_words).alias("cut"),
    )


def cut_repeats(documents: DataFrame, length: int = LENGTH, over_words: int = 0) -> DataFrame:
    """The documents with passages repeated over ``length`` bytes cut from ``text``; other columns stay.

    With ``over_words``, only passages of more words than that are cut.

    A character that loses some of its bytes goes as a whole, and a text of which nothing
    is left stays as an empty one. ``n_chars``, where there is such a column, is renewed.
    """
    cut = remove_repeats(documents, length, whole_characters=True, over_words=over_words)
    text = F.when(F.col("cut.n_removed") > 0, F.decode("cut.kept", "UTF-8")).otherwise(F.col("row.text"))
    columns = {c: F.col("row").getField(c) for c in documents.columns} | {"text": text}
    if "n_chars" in documents.columns:
        columns["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    return cut.select(*(value.alias(name) for name, value in columns.items()))


def repeat_report(documents: DataFrame) -> DataFrame:
    """Bytes, what was removed and a digest of what is left, per row of ``documents``."""
    return remove_repeats(documents).select(
        "row.doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
