"""Ready-made jobs over a folder of tables, each a function of ``(spark, tables_folder)``.

``TOKENIZER_DIR`` names the folder of the tokenizers' vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticketflow.llm import (
    bpe,
    hard_negatives,
    lexical_search,
    licenses,
    neighbours,
    packing,
    quality,
    repeats,
    sentence_pieces,
    sharding,
    similar,
    token_counts,
    toxicity,
)
from ticketflow.sources.tables import table_path


def stored(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One whole table of the folder."""
    return spark.read.parquet(table_path(tables, name))


def byte_bpe_path() -> str:
    """The vocabulary file that the token jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document; digests of both show that nothing changed."""
    return bpe.encoded_documents(stored(spark, tables, "documents"), byte_bpe_path())


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that also occur elsewhere."""
    return repeats.repeat_report(stored(spark, tables, "documents"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that every document names."""
    return licenses.scan_licenses(stored(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures of every document, and whether it is worth keeping."""
    return quality.quality_report(stored(spark, tables, "documents"))


def token_count(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens per document, and which documents exceed 512."""
    return token_counts.counted_documents(stored(spark, tables, "documents"), byte_bpe_path())


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(stored(spark, tables, "documents"), byte_bpe_path())


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similar.duplicate_report(stored(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labelled ones."""
    return toxicity.toxicity_report(stored(spark, tables, "documents"), stored(spark, tables, "labels"))


def byte_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes."""
    return sharding.shard_documents(stored(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of one vector in a hundred."""
    return neighbours.neighbour_report(stored(spark, tables, "embeddings"))


def hard_negatives_by_anchor(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors of other labels that come close to the positives of one vector in fifty."""
    return hard_negatives.negative_report(stored(spark, tables, "embeddings"))


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document with SentencePiece and decode it again; digests of both."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encoded_documents(stored(spark, tables, "documents"), model)


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by telling words."""
    return lexical_search.search(stored(spark, tables, "documents"), stored(spark, tables, "benchmark"))
