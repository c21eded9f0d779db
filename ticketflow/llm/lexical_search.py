"""Ranked search for the documents that share the most telling words with an item.

Two passes over the documents suffice, and neither moves a text. The first counts in how
many documents each word of the items occurs. The second ranks: within a batch of
documents, bitmaps of the words give every document a presence mask for an item, the set
of the item's words that it holds. Documents with one mask share a largest possible score,
so masks are evaluated from the highest such score on, until no other can reach the best
documents found. Each task hands on only its best documents per item.

The items travel to the tasks, in blocks of at most about ``PAIRS_AT_ONCE`` words, each
with two passes of its own; their number may grow without any limit on memory.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIRS_AT_ONCE = 500_000
# Documents evaluated first; each further step takes four times as many.
FIRST_STEP = 64


def _folded_bytes() -> np.ndarray:
    """The byte that stands for each byte of a text in its words, 0 where a word ends."""
    kept = np.arange(256, dtype=np.uint8)
    for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        kept[first : last + 1] = 0
    kept[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    return kept


_FOLDED = _folded_bytes()


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column of texts, A-Z in lower case, and how many each text has.

    A word is a longest run of ASCII letters, digits and all characters beyond ASCII.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = _FOLDED[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    inside = letters > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    starts[heads] = inside[heads]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | starts[1:]
    first = np.flatnonzero(starts)
    cuts = np.append(0, np.cumsum(np.flatnonzero(stops) - first + 1))
    words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(cuts), pa.py_buffer(letters[inside]))
    return words, np.diff(np.searchsorted(first, ends))


class Postings:
    """Which of the ``wanted`` words each text of a batch holds, and how often."""

    def __init__(self, texts: pa.Array, wanted: pa.Array):
        words, self.lengths = words_of(texts)
        word = pc.index_in(words, value_set=wanted)
        known = pc.is_valid(word).to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(texts)), self.lengths)[known]
        pairs, self.times = np.unique(word.drop_null().to_numpy() * np.int64(len(texts)) + text, return_counts=True)
        self.word, self.text = np.divmod(pairs, max(len(texts), 1))
        self.first = np.searchsorted(self.word, np.arange(len(wanted) + 1))


def presence_masks(postings: Postings, words: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mask that each text belongs to, and the largest score possible with each mask.

    ``most`` holds the largest score that each word gives to any of the texts.
    """
    group, bound = np.zeros(len(postings.lengths), np.int64), np.zeros(1, np.int64)
    for at in range(0, len(words), 64):
        part = words[at : at + 64]
        bits = np.zeros(len(group), np.uint64)
        for k, word in enumerate(part):
            bits[postings.text[postings.first[word] : postings.first[word + 1]]] |= np.uint64(1 << k)
        masks, own = np.unique(bits, return_inverse=True)
        held = (masks[:, None] >> np.arange(len(part), dtype=np.uint64)) & np.uint64(1)
        both, group = np.unique(group * len(masks) + own, return_inverse=True)
        bound = bound[both // len(masks)] + (held.astype(np.int64) @ most[part])[both % len(masks)]
    return group, bound


def best_texts(postings: Postings, gains: np.ndarray, words: np.ndarray, most: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts that may be among the ``k`` best for one item, and their scores.

    ``gains`` is what each posting adds to a score. Texts below ``least`` can be missing.
    """
    group, bound = presence_masks(postings, words, most)
    highest = bound[group]
    order = np.argsort(-highest, kind="stable")
    own = np.concatenate([np.arange(postings.first[w], postings.first[w + 1]) for w in words])
    text, gain = postings.text[own], gains[own]
    scores, done, step = np.zeros(len(group), np.int64), 0, FIRST_STEP
    while done < len(order) and highest[order[done]] >= least:
        # Whole masks only: texts with an equal bound are evaluated together.
        last = highest[order[min(done + step, len(order)) - 1]]
        end = int(np.searchsorted(-highest[order], -last, side="right"))
        chosen = np.zeros(len(group), bool)
        chosen[order[done:end]] = True
        np.add.at(scores, text[chosen[text]], gain[chosen[text]])
        done, step = end, 4 * step
        if done >= k:
            least = max(least, int(np.partition(scores[order[:done]], done - k)[done - k]))
    found = order[:done]
    found = found[scores[found] >= least]
    return found, scores[found]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = words_of(batch["text"])
        item = batch["item_id"].take(pa.array(np.repeat(np.arange(len(counts)), counts)))
        yield pa.RecordBatch.from_arrays([item, words.cast(pa.string())], ["item_id", "word"])


def _usable(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col(name).isNotNull()).select(F.col(name).cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item.

    ``documents`` holds ``doc_id`` and ``text``, ``items`` holds ``item_id`` and ``text``.
    Returns ``item_id, rank, doc_id, score``, ranked from 1; equal scores go to the smaller
    id. A word counts once per item, the more the fewer documents hold it; repeats in a
    document raise its score less and less, and so does a document of more words.

    Rows without an id take no part; null texts have no words, and items without words no
    result. Items with one id are one item with the words of all. Repeated documents are
    ranked each on its own.
    """
    documents = _usable(documents, "doc_id")
    pairs = _usable(items, "item_id").mapInArrow(_item_words, "item_id long, word string").distinct()
    blocks = max(1, math.ceil(pairs.count() / PAIRS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(documents, pairs.where(block == b).toArrow(), k) for b in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = functools.reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(documents: DataFrame, pairs: pa.Table, k: int) -> DataFrame:
    """Candidates for the best documents of the items in ``pairs``, with their scores."""
    column = pairs["word"].combine_chunks().cast(pa.large_string()).dictionary_encode()
    wanted, word = column.dictionary, column.indices.to_numpy()
    items, item = np.unique(pairs["item_id"].to_numpy(), return_inverse=True)
    words_by_item = np.split(word[np.argsort(item, kind="stable")], np.cumsum(np.bincount(item))[:-1])[: len(items)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents per word; under -1 the documents with any word, and all their words."""
        held, texts, words = np.zeros(len(wanted), np.int64), 0, 0
        for batch in batches:
            postings = Postings(batch["text"], wanted)
            held += np.diff(postings.first)
            texts += int((postings.lengths > 0).sum())
            words += int(postings.lengths.sum())
        some = np.flatnonzero(held)
        columns = [np.append(-1, some), np.append(texts, held[some]), np.append(words, held[some])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["word", "texts", "words"])

    totals = documents.mapInArrow(counted, "word long, texts long, words long").groupBy("word")
    totals = totals.agg(F.sum("texts").alias("texts"), F.sum("words").alias("words")).toArrow().to_pylist()
    all_texts, all_words = next(((r["texts"], r["words"]) for r in totals if r["word"] < 0), (0, 0))
    weights = np.zeros(len(wanted), np.int64)
    for row in totals:
        if row["word"] >= 0:
            weights[row["word"]] = math.floor(1000 * math.log((2 * all_texts + 2) / (2 * row["texts"] + 1)))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of a task for every item."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            postings, ids = Postings(batch["text"], wanted), batch["doc_id"].to_numpy()
            size = 100 - 90 + 90 * postings.lengths * all_texts // max(all_words, 1)
            gains = 1_000_000_000 * postings.times // (1000 * postings.times + 8 * size[postings.text])
            gains *= weights[postings.word]
            most = np.zeros(len(wanted), np.int64)
            np.maximum.at(most, postings.word, gains)
            for i, words in enumerate(words_by_item):
                scores, names = best[i]
                least = max(1, int(scores[-1])) if len(scores) == k else 1
                text, own = best_texts(postings, gains, words, most, k, least)
                scores, names = np.append(scores, own), np.append(names, ids[text])
                first = np.lexsort((names, -scores))[:k]
                best[i] = scores[first], names[first]
        for item_id, (scores, names) in zip(items.tolist(), best):
            own = [np.full(len(scores), item_id), names, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in own], ["item_id", "doc_id", "score"])

    return documents.mapInArrow(ranked, "item_id long, doc_id long, score long")
