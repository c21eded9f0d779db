"""Token counts from a table of counts per prefix.

The last token of every prefix of a word (see ``bpe``) also gives the number of tokens of
every prefix: one more than that of the prefix which the last token follows. A text's
count is the sum over its words, and where a token budget ends inside a word, that word's
table says how much of it still fits; nothing is encoded again.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.bpe import BytePairCodec, WordMemo, codec


class TokenCounter:
    """Exact token counts of texts and of their beginnings."""

    def __init__(self, bpe: BytePairCodec):
        self._bpe = bpe
        self._piece = WordMemo(lambda piece: self.prefix_counts(piece)[-1])
        self._after_space = WordMemo(lambda word: self._count_pieces(" " + word))

    def prefix_counts(self, piece: str) -> list[int]:
        """Tokens of each byte prefix of one word, from the empty one on."""
        counts, length = [0], self._bpe.token_length
        for end, token in enumerate(self._bpe.last_tokens(piece)[1:], 1):
            counts.append(counts[end - length[token]] + 1)
        return counts

    def _count_pieces(self, text: str) -> int:
        return sum(map(self._piece.__getitem__, self._bpe.pieces(text)))

    def _counted(self, text: str) -> list[tuple[str, list[str], list[int]]]:
        """Per section: its start, the words after it, and the tokens of all of these."""
        found = []
        for k, section in enumerate(self._bpe.sections(text)):
            first, rest = (section, []) if k % 2 else self._bpe.words(section)
            start = 1 if k % 2 else self._count_pieces(first)
            found.append((first, rest, [start, *map(self._after_space.__getitem__, rest)]))
        return found

    def count(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of ``text``, and the bytes of it that its first ``limit`` tokens cover.

        The second figure is cut back to a whole character.
        """
        sections = self._counted(text)
        total = sum(sum(counts) for _, _, counts in sections)
        if total <= limit:
            return total, len(text.encode("utf-8", "replace"))
        left, covered = limit, 0
        for first, rest, counts in sections:
            words = [first, *(" " + word for word in rest)]
            whole = int(np.searchsorted(np.cumsum(counts), left, side="right"))
            covered += len("".join(words[:whole]).encode("utf-8", "replace"))
            left -= sum(counts[:whole])
            if whole < len(words):
                return total, covered + self._covered(words[whole], left)
        return total, covered

    def _covered(self, text: str, left: int) -> int:
        """Bytes that the first ``left`` tokens of ``text`` cover, in whole characters."""
        covered = 0
        for piece in [text] if text in self._bpe.specials else self._bpe.pieces(text):
            count = 1 if text in self._bpe.specials else self._piece[piece]
            if count > left:
                if text in self._bpe.specials:
                    return covered
                # The encoding's own borders: back from the end, last token by last token.
                last, end = self._bpe.last_tokens(piece), len(piece.encode("utf-8", "replace"))
                for _ in range(count - left):
                    end -= self._bpe.token_length[last[end]]
                return covered + len(piece.encode("utf-8", "replace")[:end].decode("utf-8", "ignore").encode())
            left -= count
            covered += len(piece.encode("utf-8", "replace"))
        return covered


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, built once in each Python process."""
    return TokenCounter(codec(path))


def count_tokens(text: Column, tokenizer: str, limit: int) -> Column:
    """Struct ``n_tokens`` and ``fitting_bytes`` (what the first ``limit`` tokens cover).

    ``tokenizer`` is the vocabulary file. A null text counts as empty: no tokens.
    """

    @F.pandas_udf("n_tokens long, fitting_bytes long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        tokens = counter(tokenizer)
        found = [tokens.count(t, limit) for t in texts]
        return pd.DataFrame(found, columns=["n_tokens", "fitting_bytes"], dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def counted_documents(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Size, token count and what fits in ``limit`` tokens, per row of ``documents``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = documents.select("doc_id", size, count_tokens(F.col("text"), tokenizer, limit).alias("counted"))
    return counted.select(
        "doc_id",
        "n_bytes",
        "counted.n_tokens",
        (F.col("counted.n_tokens") > limit).alias("over_limit"),
        "counted.fitting_bytes",
    )
