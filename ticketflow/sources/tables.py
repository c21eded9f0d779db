"""Table readers and the per-run output folders of jobs.

Tables are Parquet files or folders under a root path, one per table name. Readers give
each table its declared column types, so that a file written by another tool with a
narrower type (``int`` for a count, say) still yields the library's schema.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketflow import schemas

# Declared schema per stored table name.
TABLE_SCHEMAS: dict[str, StructType] = {
    "booking_events": schemas.LOG_SCHEMA,
    "booking_changes": schemas.FEED_SCHEMA,
    "bookings_prev": schemas.BOOKINGS_SCHEMA,
    "bookings_next": schemas.BOOKINGS_SCHEMA,
    "rentals_fact": schemas.RENTALS_SCHEMA,
    "task_runs": schemas.RUN_LOG_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def typed_table(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, each cast to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole table with its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS.get(name)
    return typed_table(df, schema) if schema is not None else df


def stream_source_path(path: str) -> str:
    """A path a file stream can watch.

    A folder is watched as it is. A single Parquet file is wrapped in a one-name glob,
    which the file source accepts while a bare file path is rejected.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        head, _, tail = path.rpartition("/")
        return f"{head}/{{{tail}}}"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Open a Parquet folder (or file) as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def workspace_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables, checkpoints and run logs under.

    It is the cluster's ``spark.checkpoint.dir``, so every executor can reach it and
    restarted jobs find their checkpoints. Raises when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their output"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace_root(spark)}/ticketflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
