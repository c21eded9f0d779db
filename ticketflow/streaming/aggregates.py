"""Running aggregates over the change log as it streams in.

Each job is a stateful ``groupBy().agg()`` in complete mode; the state is one entry per
group (movie, date, action pair, or a single global row) and is checkpointed. The
aggregate columns are the ones the batch reports use, so a stream and a batch run over
the same rows give the same result for any split into micro-batches. There is no
watermark: late rows for old groups always count, as the log is never trimmed by time.
Each micro-batch's whole result is written as a committed snapshot
(:mod:`ticketflow.streaming.snapshots`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketflow.operators import enrich as enrich_ops
from ticketflow.operators import insights as insight_ops
from ticketflow.operators import reports
from ticketflow.streaming.enriched import log_stream
from ticketflow.streaming.ingest import DEFAULT_TRIGGER, start_trigger
from ticketflow.streaming.snapshots import write_snapshot


def insights_stream(log: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per-movie insights of a log stream at a clock fixed for the whole run.

    Rows dated after ``as_of`` never count; a moving clock needs the batch refresh.
    """
    valid = enrich_ops.valid_only(enrich_ops.enrich_bookings(log, as_of))
    agg = valid.groupBy("movie_id").agg(*insight_ops.insight_aggregates())
    return insight_ops.finish_insights(agg, F.localtimestamp())


def key_metrics_stream(log: DataFrame) -> DataFrame:
    """Headline figures over every enriched row of a log stream."""
    return reports.key_metrics(enrich_ops.enrich_stored(log))


def change_counts_stream(log: DataFrame) -> DataFrame:
    """Rows per (action, update flag) pair."""
    return log.groupBy("change_action", "is_update").agg(F.count(F.lit(1)).alias("change_rows"))


def daily_trend_stream(log: DataFrame) -> DataFrame:
    """The daily trend of a log stream."""
    enriched = enrich_ops.enrich_stored(log).where(F.col("booking_date_only").isNotNull())
    return reports.finish_daily_trend(
        enriched.groupBy("booking_date_only").agg(*reports.daily_trend_measures())
    )


def quality_report_stream(log: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The data-quality report of a log stream at a fixed clock."""
    return enrich_ops.finish_quality_report(log.agg(*enrich_ops.quality_measures(as_of)))


def run_complete(
    result: DataFrame, table_root: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a complete-mode query whose every micro-batch is committed as a snapshot."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, table_root, batch_id)

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
    )
    return start_trigger(writer, trigger).start()


def stream_insights(
    spark: SparkSession,
    log_paths: Sequence[str] | str,
    table_root: str,
    checkpoint: str,
    as_of: dt.datetime | str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep per-movie insights current as log rows arrive."""
    log = log_stream(spark, [log_paths] if isinstance(log_paths, str) else log_paths)
    return run_complete(insights_stream(log, as_of), table_root, checkpoint, trigger)


def stream_key_metrics(
    spark: SparkSession,
    log_paths: Sequence[str] | str,
    table_root: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep the headline figures current as log rows arrive."""
    log = log_stream(spark, [log_paths] if isinstance(log_paths, str) else log_paths)
    return run_complete(key_metrics_stream(log), table_root, checkpoint, trigger)


def stream_change_counts(
    spark: SparkSession,
    log_paths: Sequence[str] | str,
    table_root: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep running counts of change rows by action and update flag."""
    log = log_stream(spark, [log_paths] if isinstance(log_paths, str) else log_paths)
    return run_complete(change_counts_stream(log), table_root, checkpoint, trigger)


def stream_daily_trend(
    spark: SparkSession,
    log_paths: Sequence[str] | str,
    table_root: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep the daily trend current as log rows arrive."""
    log = log_stream(spark, [log_paths] if isinstance(log_paths, str) else log_paths)
    return run_complete(daily_trend_stream(log), table_root, checkpoint, trigger)


def stream_quality_report(
    spark: SparkSession,
    log_paths: Sequence[str] | str,
    table_root: str,
    checkpoint: str,
    as_of: dt.datetime | str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep the data-quality report current as log rows arrive, at a fixed clock."""
    log = log_stream(spark, [log_paths] if isinstance(log_paths, str) else log_paths)
    return run_complete(quality_report_stream(log, as_of), table_root, checkpoint, trigger)
