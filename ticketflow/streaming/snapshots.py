"""Committed snapshots of a table that is replaced as a whole.

Streaming aggregations in complete mode produce, per micro-batch, the whole current
result, and compaction of the current-bookings table produces a new base. Each snapshot
is written to a fresh folder and then one row naming that folder is appended to a
commit table; readers take the newest committed snapshot. A batch that is
replayed after a failure writes a new folder and a new commit row, so nothing is ever
overwritten or removed, and a half-written folder is never read.

A table that only grows is kept the same way, each batch holding what it adds:
:func:`committed_folders` lists one folder for every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


def _read_commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/{COMMITS}")
    except AnalysisException:
        return None


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether ``batch_id`` already has a committed snapshot (a filtered lookup of one id)."""
    commits = _read_commits(spark, root)
    if commits is None:
        return False
    return commits.where(F.col("batch_id") == int(batch_id)).limit(1).count() > 0


def write_snapshot(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the snapshot of ``batch_id`` and commit it."""
    spark = df.sparkSession
    folder = f"{root}/data/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder, partitionBy=list(partition_by) or None)
    spark.createDataFrame([(int(batch_id), folder)], "batch_id BIGINT, folder STRING").write.mode(
        "append"
    ).parquet(f"{root}/{COMMITS}")
    return folder


def latest_committed_batch(spark: SparkSession, root: str) -> int | None:
    """The newest committed batch id, or ``None``."""
    commits = _read_commits(spark, root)
    if commits is None:
        return None
    value = commits.agg(F.max("batch_id")).first()[0]
    return None if value is None else int(value)


def committed_folders(spark: SparkSession, root: str, after: int | None = None) -> dict[int, str]:
    """The folder of every committed batch, of those beyond ``after`` if given, in order."""
    commits = _read_commits(spark, root)
    if commits is None:
        return {}
    if after is not None:
        commits = commits.where(F.col("batch_id") > after)
    rows = commits.groupBy("batch_id").agg(F.min("folder").alias("folder")).orderBy("batch_id").collect()
    return {r["batch_id"]: r["folder"] for r in rows}


def read_batches(spark: SparkSession, root: str, folders: Sequence[str], schema: StructType) -> DataFrame:
    """The rows of several committed folders of one table, partitioned or not."""
    rows = spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*folders)
    return rows.select(*schema.fieldNames())


def latest_snapshot_folder(spark: SparkSession, root: str) -> str | None:
    commits = _read_commits(spark, root)
    if commits is None:
        return None
    row = commits.orderBy(F.desc("batch_id"), F.asc("folder")).limit(1).first()
    return None if row is None else row["folder"]


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed snapshot, or ``None`` when nothing is committed yet."""
    folder = latest_snapshot_folder(spark, root)
    if folder is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder)
