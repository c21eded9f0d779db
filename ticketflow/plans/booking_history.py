"""Maintenance of the booking history: every version of every booking, with its validity.

Each run takes the captures that the log has gained and writes one batch: the versions
that have ended since, which never change again, and all versions that still hold. It reads
the new log rows and the versions that held before, not the rest of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampNTZType

from ticketflow import schemas
from ticketflow.operators.history import VERSION_COLUMNS, booking_versions, capture_states
from ticketflow.streaming.snapshots import committed_folders, read_batches, write_snapshot

_TIMES = [StructField("valid_from", TimestampNTZType()), StructField("valid_to", TimestampNTZType())]
HISTORY_SCHEMA = StructType(
    [*schemas.BOOKINGS_SCHEMA.fields, schemas.LOG_SCHEMA["change_seq"], *_TIMES, StructField("has_ended", BooleanType())]
)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions: the ended ones of every run, and those that held after the last."""
    folders = list(committed_folders(spark, root).values())
    if not folders:
        return spark.createDataFrame([], HISTORY_SCHEMA).select(*VERSION_COLUMNS)
    ended = read_batches(spark, root, folders, HISTORY_SCHEMA).where("has_ended").select(*VERSION_COLUMNS)
    return ended.union(_holding(spark, root, folders[-1]))


def _holding(spark: SparkSession, root: str, folder: str) -> DataFrame:
    return read_batches(spark, root, [folder], HISTORY_SCHEMA).where("NOT has_ended").select(*VERSION_COLUMNS)


def update_history(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Take the log's captures since the last run into the history at ``root``; return it all.

    The log must hold whole captures. A run without new captures writes nothing, and one that
    fails leaves the history as it was.
    """
    folders = committed_folders(spark, root)
    taken = max(folders, default=None)
    new = log if taken is None else log.where(F.col("change_seq") > taken)
    last = new.agg(F.max("change_seq")).first()[0]
    if last is None:
        return read_history(spark, root)
    states = capture_states(new.where(F.col("change_seq") <= last))
    versions = booking_versions(states)
    if taken is not None:
        # A version that held ends with the booking's first new capture.
        ends = states.groupBy("booking_id").agg(F.min_by("valid_from", "change_seq").alias("_end"))
        held = _holding(spark, root, folders[taken]).drop("valid_to").join(ends, "booking_id", "left")
        versions = versions.union(held.withColumnRenamed("_end", "valid_to").select(*VERSION_COLUMNS))
    rows = versions.withColumn("has_ended", F.col("valid_to").isNotNull())
    write_snapshot(rows, root, int(last), partition_by=["has_ended"])
    return read_history(spark, root)
