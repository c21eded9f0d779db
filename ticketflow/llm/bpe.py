"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a word has exactly one encoding, so it has exactly one *last token*. An
automaton over the vocabulary lists the tokens that end at each position; the last token
is the one that starts where another prefix ends and that BPE would keep apart from that
prefix's own last token. Following the last tokens back from the end gives the ids. The
work is linear in the length of a word, however long it is.

Words recur, so each Python worker keeps the ids of the words it met, up to
``WORDS_KEPT`` of them; the memory does not grow with the input.
"""

from __future__ import annotations

import functools
import json
import re
import struct

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_KEPT = 400_000
_SPACE = r"\t-\r \x85\xa0  -     　"
# The word split of byte-level BPE tokenizers.
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# Where a space does not start a new word by itself: before white space or the end.
_OPEN_SPACE = re.compile(rf" (?:[{_SPACE}]|\Z)")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordMemo(dict):
    """Results of ``work`` per word, emptied when it holds ``WORDS_KEPT`` words."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, word):
        if len(self) >= WORDS_KEPT:
            self.clear()
        result = self[word] = self.work(word)
        return result


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary file (``.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, letters = spec["model"]["vocab"], _byte_letters()
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._letters = dict(enumerate(letters))
        byte_of = {letter: b for b, letter in enumerate(letters)}
        size = max([*vocabulary.values(), *self.specials.values()]) + 1
        self.token_bytes: list[bytes] = [b""] * size
        self.token_length = [0] * size
        self._rank, self._halves = [-1] * size, [(0, 0)] * size
        self._pair_rank: dict[tuple[int, int], int] = {}
        self._apart = WordMemo(self._stay_apart)
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self._pair_rank[pair] = self._rank[whole] = rank
            self._halves[whole] = pair
        self._ids: dict[str, int] = {}
        self._starts = {""}
        for token, i in vocabulary.items():
            if token not in self.specials:
                self.token_bytes[i] = bytes(byte_of[c] for c in token)
                self.token_length[i] = len(token)
                self._ids[token] = i
                self._starts.update(token[:n] for n in range(1, len(token) + 1))
        self._steps = WordMemo(self._step)
        for token, i in self.specials.items():
            self.token_bytes[i] = token.encode()
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        lengths = np.array([len(t) for t in self.token_bytes])
        self._byte_table = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        self._byte_counts, self._byte_starts = lengths, np.cumsum(lengths) - lengths
        self._piece = WordMemo(self._encode_piece)
        self._after_space = WordMemo(lambda word: self._encode_pieces(" " + word))
        self._first = WordMemo(self._encode_pieces)

    def _step(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """Automaton step: the longest end of ``text`` that starts a token, and the tokens
        (with their lengths) that ``text`` ends with, longest first."""
        while text not in self._starts:
            text = text[1:]
        ends = [text[k:] for k in range(len(text))]
        return text, [(self._ids[e], len(e)) for e in ends if e in self._ids]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether BPE keeps two adjacent tokens: no merge across their border comes first."""
        left, right = pair
        rank, limit = self._rank, len(self._pair_rank)
        while self._pair_rank.get((left, right), limit) >= limit:
            if rank[left] < 0 and rank[right] < 0:
                return True
            # Undo the later merge; of two equal ones the left was made first.
            if rank[left] > rank[right]:
                limit, left = rank[left], self._halves[left][1]
            else:
                limit, right = rank[right] + 1, self._halves[right][0]
        return False

    def last_tokens(self, piece: str) -> list[int]:
        """The last token of every byte prefix of one word (entry 0 is unused)."""
        spelled = piece.encode("utf-8", "replace").decode("latin-1").translate(self._letters)
        last, state, steps, apart = [-1], "", self._steps, self._apart
        for end, letter in enumerate(spelled, 1):
            state, ending = steps[state + letter]
            for token, length in ending:
                if length == end or apart[last[end - length], token]:
                    last.append(token)
                    break
        return last

    def _encode_piece(self, piece: str) -> bytes:
        last, back = self.last_tokens(piece), []
        end = len(last) - 1
        while end:
            back.append(last[end])
            end -= self.token_length[last[end]]
        return struct.pack(f"<{len(back)}I", *reversed(back))

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self._piece.__getitem__, self.pieces(text)))

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The words that are encoded one by one."""
        return [text] if text[1:].isalpha() and text[0] == " " else _PIECES.findall(text)

    def sections(self, text: str) -> list[str]:
        """The text cut at special tokens; every second section is one."""
        return self._special.split(text) if self._special and any(s in text for s in self.specials) else [text]

    @staticmethod
    def words(section: str) -> tuple[str, list[str]]:
        """The start of a section and the words after it, which a space each precedes."""
        if _OPEN_SPACE.search(section):
            return section, []
        first, *rest = section.split(" ")
        return first, rest

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        parts = []
        for k, section in enumerate(self.sections(text)):
            if k % 2:
                parts.append(np.array([self.specials[section]], "<u4").tobytes())
                continue
            first, rest = self.words(section)
            parts.append(self._first[first] if len(first) < 200 else self._encode_pieces(first))
            parts += map(self._after_space.__getitem__, rest)
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included."""
        tokens = np.frombuffer(ids, "<u4")
        counts = self._byte_counts[tokens]
        before = np.cumsum(counts) - counts
        at = np.repeat(self._byte_starts[tokens] - before, counts)
        at += np.arange(len(at))
        return self._byte_table[at].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, built once in each Python process."""
    return BytePairCodec(path)


@functools.lru_cache(maxsize=2)
def library_codec(path: str) -> tiktoken.Encoding:
    """A compiled encoder of the same vocabulary file, for jobs that only need the ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = {letter: b for b, letter in enumerate(_byte_letters())}
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in specials}
    return tiktoken.Encoding("bytes", pat_str=_PIECES.pattern, mergeable_ranks=ranks, special_tokens=specials)


def encode_text(text: Column, tokenizer: str) -> Column:
    """Struct ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` (text).

    ``tokenizer`` is the vocabulary file. A null text counts as empty and has no ids.
    """

    @F.pandas_udf("ids binary, decoded string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        bpe = codec(tokenizer)
        ids = [bpe.encode(t) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    return encoded(F.coalesce(text, F.lit("")))


def encoded_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and digests of ids and decoded text, per row of ``documents``."""
    coded = documents.select("doc_id", encode_text(F.col("text"), tokenizer).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
