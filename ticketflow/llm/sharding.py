"""Sharding through fixed virtual slots.

A record's key hashes to one of a fixed number of slots, and a small versioned table says
which shard holds each slot. Balancing never rehashes records: it adds up the bytes per
slot and edits that table, moving as few slots as it needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.sources.tables import new_run_folder

SLOTS = 8192


def virtual_slot(*key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; it depends on the key alone."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def rebalanced(shard_of: np.ndarray, load: np.ndarray, shards: int) -> np.ndarray:
    """The next version of a slot-to-shard map: loads near equal, few slots moved.

    Again and again, the fullest shard gives the emptiest one the slot that comes closest
    to half of their difference, until no move narrows it. Shards new to the map start
    empty.
    """
    shard_of = shard_of.copy()
    total = np.bincount(shard_of, load, shards)
    while True:
        full, empty = int(total.argmax()), int(total.argmin())
        gap = total[full] - total[empty]
        own = np.flatnonzero((shard_of == full) & (load > 0) & (load < gap))
        if not len(own):
            return shard_of
        slot = own[np.abs(load[own] - gap / 2).argmin()]
        shard_of[slot] = empty
        total[full] -= load[slot]
        total[empty] += load[slot]


def write_map(spark: SparkSession, path: str, version: int, shard_of: np.ndarray) -> None:
    """Append one version of the map to the table at ``path``."""
    rows = [(version, slot, int(shard)) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, "version int, virtual_slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """Slots and shards of one version of the map."""
    return spark.read.parquet(path).where(F.col("version") == version).select("virtual_slot", "shard")


def latest_map(spark: SparkSession, path: str) -> tuple[int, np.ndarray]:
    """The newest version of the map at ``path``, and the shard of every slot."""
    version = spark.read.parquet(path).agg(F.max("version")).first()[0]
    rows = read_map(spark, path, version).orderBy("virtual_slot").collect()
    return version, np.array([r["shard"] for r in rows])


def shard_documents(
    documents: DataFrame, shards: int = 24, slots: int = SLOTS, map_path: str | None = None
) -> DataFrame:
    """Put every row of ``documents`` into one of ``shards`` shards of near equal bytes.

    A document weighs its UTF-8 bytes (none for a null text) plus 8. Returns ``doc_id,
    size, text_crc32, law, shard, slot, grown_shard, virtual_slot``: ``slot`` is the place
    within the shard, from 0 without gaps; ``grown_shard`` is null, since adding a shard
    to a map balanced by bytes is a new version of it. Rows without an id are spread by
    their text.

    ``map_path`` names the map of an earlier run. It is rebalanced for these documents, which
    moves few slots, and the result is written there as its next version.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "sharding")
    if map_path is not None:
        slots = len(latest_map(spark, map_path)[1])
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    key = F.when(F.col("doc_id").isNull(), F.col("text_crc32")).otherwise(F.col("doc_id"))
    records.withColumn("virtual_slot", virtual_slot(key, slots=slots)).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")

    load, rows = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    for row in sums.collect():  # one row per slot at most
        load[row["virtual_slot"]], rows[row["virtual_slot"]] = row["bytes"], row["rows"]
    if map_path is None:
        map_path = f"{folder}/map"
        write_map(spark, map_path, 1, np.arange(slots) % shards)
    version, known = latest_map(spark, map_path)
    write_map(spark, map_path, version + 1, rebalanced(known, load, shards))

    sizes = spark.createDataFrame([(s, int(n)) for s, n in enumerate(rows)], "virtual_slot int, rows long")
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    places = read_map(spark, map_path, version + 1).join(sizes, "virtual_slot").withColumn("before", before)
    own = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        records.withColumn("own", own)
        .join(places, "virtual_slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("before") + F.col("own")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
        )
    )
