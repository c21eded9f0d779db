"""SentencePiece encoding and decoding with a table of distinct marked words.

SentencePiece turns every space into a marker and puts one in front of the text. Where no
piece of the vocabulary goes on after other letters with a marker, a text can be cut in
front of its markers and each marked word segmented by itself. So some texts at a time become
one column of words with their positions; each distinct word is segmented once, and the
ids are joined back by position. Words stay in the task that read them: no shuffle, and
memory is bounded by these texts.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
# Texts that share one table of words: it takes about ten times their memory.
TEXTS = 2000


class PieceCodec:
    """Encoder and decoder of texts for one SentencePiece model.

    Raises ``ValueError`` for a model whose pieces cross a marker, or which puts no marker
    in front of a text: its words cannot be segmented by themselves.
    """

    def __init__(self, path: str):
        self.segmenter = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.segmenter.id_to_piece, range(self.segmenter.get_piece_size()))
        crossing = re.compile(f"[^{MARKER}]{MARKER}")
        if any(map(crossing.search, pieces)) or self.segmenter.normalize("a") != f"{MARKER}a":
            raise ValueError(f"words are not independent in {path}")

    def marked_words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The marked words of all texts in one array, and where in it each text starts.

        Markers are written as spaces here; a normalised text has no others.
        """
        marked = pa.array([self.segmenter.normalize(t) for t in texts], pa.large_string())
        marked = pc.replace_substring(marked, MARKER, " ")
        _, offsets, letters = marked.buffers()
        ends = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
        space = np.frombuffer(letters or b"", np.uint8)[: ends[-1]] == ord(" ")
        # A word starts at the first of its markers, and with every text.
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[ends[:-1][ends[:-1] < ends[1:]]] = True
        cuts = np.append(np.flatnonzero(starts), ends[-1])
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), letters)
        return words, np.searchsorted(cuts, ends)

    def segmented(self, words: list[str]) -> pa.Array:
        """The ids of each marked word; the segmenter puts the first marker back itself."""
        alone = [self.segmenter.piece_to_id(MARKER)]
        return pa.array([ids or alone for ids in self.segmenter.encode([w[1:] for w in words])], pa.list_(pa.int32()))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of every text."""
        words, first = self.marked_words(texts)
        table = words.dictionary_encode()
        ids = self.segmented(table.dictionary.to_pylist()).take(table.indices)
        ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(ends[first].astype(np.int32), ids.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of every list of ids."""
        return pa.array((self.segmenter.decode(i.values.tolist()) for i in ids), pa.string())


@functools.lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, built once in each Python process."""
    return PieceCodec(path)


def encode_pieces(text: Column, model: str) -> Column:
    """Struct ``ids`` (array of int) and ``decoded`` (the text of these ids).

    ``model`` is the path of the model file. A null text counts as empty and has no ids.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encoded(texts: pa.Array) -> pa.Array:
        codec, parts = piece_codec(model), []
        for at in range(0, len(texts), TEXTS):
            ids = codec.encode(texts[at : at + TEXTS].to_pylist())
            parts.append(pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"]))
        return pa.concat_arrays(parts)

    return encoded(F.coalesce(text, F.lit("")))


def encoded_documents(documents: DataFrame, model: str) -> DataFrame:
    """Token count and digests of ids and decoded text, per row of ``documents``.

    The ids are digested as decimal numbers joined by commas. Null and empty texts have no
    tokens; repeated rows are each returned, and an empty table gives no rows.
    """
    coded = documents.select("doc_id", encode_pieces(F.col("text"), model).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
