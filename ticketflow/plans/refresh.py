"""Refresh jobs that carry the change log to the enriched table and the insights table.

- :func:`refresh_insights` maintains the insights table incrementally: new log rows, and
  bookings that the advancing clock turned valid, are added to stored day totals.
- :func:`refresh_cycle` is the on-demand refresh: bring the enriched table up to date
  with a stream run that processes what is available, then rebuild the insights.
- :func:`snapshot_to_insights` goes end to end from two snapshots of the bookings table
  to new insights: capture, append to the feed, ingest, enrich, aggregate.

Every step appends a run record; a failed step stops the cycle and leaves the stored
insights as they were, because each refresh writes a new table folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketflow import schemas
from ticketflow.functions import refresh_clock
from ticketflow.functions.time_parts import as_datetime
from ticketflow.operators import changes as change_ops
from ticketflow.operators import enrich as enrich_ops
from ticketflow.operators import insights as insight_ops
from ticketflow.plans.run_log import FAILED, SUCCEEDED, append_run
from ticketflow.sources.sinks import publish_capture, save_table
from ticketflow.streaming.enriched import refresh_enriched
from ticketflow.streaming.ingest import ingest_changes, last_logged_capture
from ticketflow.streaming.snapshots import latest_committed_batch, read_latest, write_snapshot


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def rows_to_add(enriched: DataFrame, since_seq: int, last_as_of, as_of) -> DataFrame:
    """Valid rows that a refresh at ``last_as_of`` up to capture ``since_seq`` did not count.

    These are the new log rows, and older ones whose show time the clock has passed since.
    """
    date, last, now = F.col("booking_date"), refresh_clock(last_as_of), refresh_clock(as_of)
    new = (F.col("change_seq") > since_seq) & (date.isNull() | (date <= now))
    return enriched.where(new | ((date > last) & (date <= now)))


def refreshed_totals(stored: DataFrame, enriched: DataFrame, since_seq: int, last_as_of, as_of) -> DataFrame:
    """Day totals at ``as_of`` from the stored ones and the enriched rows to add.

    If the clock moved backwards, rows that were valid may have turned invalid, so
    everything is recomputed.
    """
    if as_datetime(as_of) < as_datetime(last_as_of):
        return insight_ops.day_totals(enrich_ops.valid_only(enrich_ops.with_validity(enriched, as_of)))
    added = enrich_ops.with_validity(rows_to_add(enriched, since_seq, last_as_of, as_of), as_of)
    return insight_ops.add_day_totals(stored, insight_ops.day_totals(enrich_ops.valid_only(added)))


def refresh_insights(
    spark: SparkSession,
    previous_totals: str,
    enriched: DataFrame,
    since_seq: int,
    last_as_of,
    as_of,
    out_path: str,
    run_log_path: str,
    name: str = "refresh_insights",
) -> DataFrame:
    """Bring the insights up to date from the day totals of the previous refresh.

    Writes the new totals to ``out_path/day_totals`` and the insights table to
    ``out_path/insights``, and appends a run record with the number of rows counted now.
    """
    scheduled = _now()
    stored = spark.read.parquet(previous_totals)
    try:
        totals = spark.read.parquet(
            save_table(refreshed_totals(stored, enriched, since_seq, last_as_of, as_of), f"{out_path}/day_totals")
        )
        save_table(insight_ops.insights_from_totals(totals, as_of), f"{out_path}/insights")
        counted = [t.agg(F.sum("total_bookings")).first()[0] or 0 for t in (totals, stored)]
    except Exception as err:
        append_run(spark, run_log_path, name, scheduled, scheduled, FAILED, None, str(err))
        raise
    added = counted[0] if as_datetime(as_of) < as_datetime(last_as_of) else counted[0] - counted[1]
    append_run(spark, run_log_path, name, scheduled, scheduled, SUCCEEDED, int(added))
    return spark.read.parquet(f"{out_path}/insights").select(*schemas.INSIGHT_COLUMNS)


def finished_input_rows(query: StreamingQuery) -> int:
    """Wait until ``query`` ends and return how many rows it read.

    A query keeps only the reports of its latest batches, so they are gathered as it runs.
    """
    rows: dict[int, int] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        for report in query.recentProgress:
            rows[report["batchId"]] = max(rows.get(report["batchId"], 0), report["numInputRows"])
    return sum(rows.values())


def refresh_cycle(
    spark: SparkSession,
    log_paths: Sequence[str],
    enriched_path: str,
    enriched_checkpoint: str,
    insights_path: str,
    run_log_path: str,
    as_of,
    partition_by: Sequence[str] = (),
) -> DataFrame | None:
    """One on-demand refresh: enriched table first, then the insights table.

    The insights are committed as a new snapshot under ``insights_path``, so the same call
    can be repeated. Returns them, or raises when a step fails (readers then keep the
    previous snapshot). ``partition_by`` lays out the
    enriched table, e.g. by ``booking_date_only`` for date-range readers.
    """
    scheduled = _now()
    try:
        query = refresh_enriched(
            spark, list(log_paths), enriched_path, enriched_checkpoint, trigger=None, partition_by=partition_by
        )
        read_rows = finished_input_rows(query)
    except Exception as err:
        append_run(spark, run_log_path, "refresh_enriched", scheduled, scheduled, FAILED, None, str(err))
        raise
    append_run(spark, run_log_path, "refresh_enriched", scheduled, scheduled, SUCCEEDED, read_rows)

    started = _now()
    try:
        enriched = spark.read.parquet(enriched_path).select(*schemas.ENRICHED_STORED_COLUMNS)
        gold = insight_ops.movie_insights(enrich_ops.with_validity(enriched, as_of), as_of)
        write_snapshot(gold, insights_path, (latest_committed_batch(spark, insights_path) or 0) + 1)
        read_rows = enriched.count()
    except Exception as err:
        append_run(spark, run_log_path, "refresh_insights", started, started, FAILED, None, str(err))
        raise
    append_run(spark, run_log_path, "refresh_insights", started, started, SUCCEEDED, read_rows)
    return read_latest(spark, insights_path).select(*schemas.INSIGHT_COLUMNS)


def snapshot_to_insights(
    spark: SparkSession,
    before: DataFrame,
    after: DataFrame,
    log_paths: Sequence[str],
    feed_path: str,
    folder: str,
    as_of,
) -> DataFrame:
    """Capture ``before`` to ``after`` as one new capture, append it to the feed, ingest it
    into the log, refresh the enriched table and rebuild the insights.

    ``log_paths`` are the existing log locations; new log rows go to ``folder/log``.
    """
    log_new = f"{folder}/log"
    seq = last_logged_capture(spark, list(log_paths), log_new) + 1
    capture = change_ops.capture_changes(before, after).withColumn("change_seq", F.lit(seq).cast("bigint"))
    publish_capture(capture.select(*schemas.FEED_COLUMNS), feed_path)
    ingest = ingest_changes(
        spark, feed_path, log_new, f"{folder}/checkpoints/ingest", trigger=None, existing_log=list(log_paths)
    )
    ingest.awaitTermination()
    return refresh_cycle(
        spark,
        [*log_paths, log_new],
        f"{folder}/enriched",
        f"{folder}/checkpoints/enriched",
        f"{folder}/insights",
        f"{folder}/run_log",
        as_of,
    )
