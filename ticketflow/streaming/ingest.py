"""Ingest: stream the change feed into the change log.

The feed is a folder of Parquet files, each holding whole captures. The file source
tracks which files it has read in its checkpoint, and the Parquet sink records every
committed batch in its own metadata log, so a restart after a stop or a failure
resumes where the last committed batch ended: no capture is lost and none is appended
twice. Each micro-batch takes whole files, so a capture is never split across appends.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ticketflow import schemas
from ticketflow.operators.changes import stamp_changes
from ticketflow.sources.tables import read_stream

DEFAULT_TRIGGER = "1 minute"


def last_logged_capture(spark: SparkSession, log_paths: Sequence[str], own_log: str | None = None) -> int:
    """The largest capture number in the log, 0 for an empty one.

    Every path of ``log_paths`` must exist; ``own_log``, which the calling job writes
    itself, may still be missing. Reads one column; Parquet statistics make this cheap.
    """
    last = 0
    for path in [*log_paths, *([own_log] if own_log else [])]:
        try:
            value = spark.read.schema(schemas.LOG_SCHEMA).parquet(path).agg(F.max("change_seq")).first()[0]
        except AnalysisException:
            if path != own_log:
                raise
            continue
        last = max(last, int(value or 0))
    return last


def kept_start(spark: SparkSession, checkpoint: str, first_start: Callable[[], int]) -> int:
    """The capture after which a stream began, found at its first start.

    It is kept beside the checkpoint, and later starts read it back, whatever the log has
    taken since. A marker left empty by a crash is written again.
    """
    marker = f"{checkpoint.rstrip('/')}_start"
    try:
        row = spark.read.schema("after_seq BIGINT").parquet(marker).agg(F.min("after_seq")).first()
        if row[0] is not None:
            return int(row[0])
    except AnalysisException:
        pass
    after = first_start()
    spark.createDataFrame([(after,)], "after_seq BIGINT").write.mode("append").parquet(marker)
    return after


def start_trigger(writer, trigger: str | None):
    """``None`` processes what is available and stops; text is a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def ingest_stream(
    spark: SparkSession, feed_path: str, after_seq: int, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed rows of captures after ``after_seq``, stamped as log rows."""
    feed = read_stream(spark, feed_path, schemas.FEED_SCHEMA, max_files_per_trigger)
    return stamp_changes(feed.where(F.col("change_seq") > after_seq))


def ingest_changes(
    spark: SparkSession,
    feed_path: str,
    log_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    existing_log: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending new feed captures to the log at ``log_path``.

    Captures already in the log (in ``existing_log`` or ``log_path``) when the job first
    starts are skipped; rows with no action are dropped; each append is stamped with its own time. Restarting on
    the same ``checkpoint`` resumes without loss or repeats, with any trigger.
    ``max_files_per_trigger`` bounds a catch-up micro-batch; keep it at or above the
    number of files one capture is published in, so that no capture is split.
    """
    after = kept_start(spark, checkpoint, lambda: last_logged_capture(spark, existing_log, log_path))
    rows = ingest_stream(spark, feed_path, after, max_files_per_trigger)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return start_trigger(writer, trigger).start(log_path)


def resume_ingest(
    spark: SparkSession,
    feed_path: str,
    log_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    existing_log: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Restart ingest on its checkpoint after a pause or failure, possibly with a new interval."""
    return ingest_changes(spark, feed_path, log_path, checkpoint, trigger, existing_log, max_files_per_trigger)


def read_log(spark: SparkSession, log_paths: Sequence[str]) -> DataFrame:
    """The change log spread over several locations, as one DataFrame.

    A location that cannot be read raises an error.
    """
    if not log_paths:
        return spark.createDataFrame([], schemas.LOG_SCHEMA)
    return spark.read.schema(schemas.LOG_SCHEMA).parquet(*log_paths).select(*schemas.LOG_COLUMNS)
