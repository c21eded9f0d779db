"""Ready-made streaming and refresh jobs over a folder of booking tables.

Like :mod:`ticketflow.plans.jobs`, each takes a ``SparkSession`` and the table folder.
Streams run with an "available now" trigger, so a job processes what the source holds
and stops; its checkpoint, output and run log live in a fresh folder under the
session's ``spark.checkpoint.dir``. Each job returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession

from ticketflow import schemas
from ticketflow.plans import refresh
from ticketflow.plans import schedule
from ticketflow.plans.jobs import REPORT_AS_OF
from ticketflow.sources.tables import new_run_folder, read_table, table_path
from ticketflow.streaming import aggregates
from ticketflow.streaming.current_insights import stream_current_insights
from ticketflow.streaming.enriched import refresh_enriched as start_refresh_enriched
from ticketflow.streaming.ingest import ingest_changes as start_ingest
from ticketflow.streaming.ingest import last_logged_capture, read_log
from ticketflow.streaming.snapshots import read_latest
from ticketflow.streaming.upsert import compact_current_bookings
from ticketflow.streaming.upsert import upsert_current_bookings as start_upsert


def _run(query) -> None:
    """Wait for a stream started with an available-now trigger to finish."""
    query.awaitTermination()


def ingest_changes(spark: SparkSession, root: str) -> DataFrame:
    """Append the feed's captures that the log lacks; return the appended rows."""
    folder = new_run_folder(spark, "ingest_changes")
    log_new = f"{folder}/log"
    _run(
        start_ingest(
            spark,
            table_path(root, "booking_changes"),
            log_new,
            f"{folder}/checkpoints/ingest",
            trigger=None,
            existing_log=[table_path(root, "booking_events")],
        )
    )
    return read_log(spark, [log_new])


def refresh_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole log into a new enriched table; return the table."""
    folder = new_run_folder(spark, "refresh_enriched")
    _run(
        start_refresh_enriched(
            spark, table_path(root, "booking_events"), f"{folder}/enriched", f"{folder}/checkpoints/enriched", None
        )
    )
    return spark.read.parquet(f"{folder}/enriched").select(*schemas.ENRICHED_STORED_COLUMNS)


def _stream_result(spark: SparkSession, job: str, start) -> DataFrame:
    """Run a complete-mode stream into a fresh folder; return its newest snapshot."""
    folder = new_run_folder(spark, job)
    _run(start(f"{folder}/result", f"{folder}/checkpoints/{job}"))
    return read_latest(spark, f"{folder}/result")


def stream_insights(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per-movie insights of the whole log as a streaming aggregate at a fixed clock."""
    log = table_path(root, "booking_events")
    return _stream_result(
        spark, "stream_insights", lambda out, ck: aggregates.stream_insights(spark, log, out, ck, as_of, None)
    ).select(*schemas.INSIGHT_COLUMNS)


def stream_insights_current(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Insights over current bookings, kept live while the whole log streams in."""
    folder = new_run_folder(spark, "stream_insights_current")
    log = table_path(root, "booking_events")
    _run(stream_current_insights(spark, log, folder, f"{folder}/checkpoints/insights", as_of, None))
    return read_latest(spark, f"{folder}/insights").select(*schemas.INSIGHT_COLUMNS)


def stream_key_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures of the whole log as a streaming aggregate."""
    log = table_path(root, "booking_events")
    return _stream_result(
        spark, "stream_key_metrics", lambda out, ck: aggregates.stream_key_metrics(spark, log, out, ck, None)
    )


def stream_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Change rows per action and update flag as a streaming aggregate."""
    log = table_path(root, "booking_events")
    return _stream_result(
        spark, "stream_change_counts", lambda out, ck: aggregates.stream_change_counts(spark, log, out, ck, None)
    )


def stream_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """The daily trend of the whole log as a streaming aggregate."""
    log = table_path(root, "booking_events")
    return _stream_result(
        spark, "stream_daily_trend", lambda out, ck: aggregates.stream_daily_trend(spark, log, out, ck, None)
    )


def stream_quality_report(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The data-quality report of the whole log as a streaming aggregate."""
    log = table_path(root, "booking_events")
    return _stream_result(
        spark,
        "stream_quality_report",
        lambda out, ck: aggregates.stream_quality_report(spark, log, out, ck, as_of, None),
    )


def upsert_current_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed's captures after the log's last into ``bookings_prev``; compact and
    return the merged table."""
    folder = new_run_folder(spark, "upsert_current_bookings")
    table = f"{folder}/current_bookings"
    after = last_logged_capture(spark, [table_path(root, "booking_events")])
    _run(
        start_upsert(
            spark, table_path(root, "booking_changes"), table, f"{folder}/checkpoints/upsert", after, None
        )
    )
    return compact_current_bookings(spark, table, table_path(root, "bookings_prev"))


def refresh_cycle(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """One on-demand refresh of the enriched and insights tables from the whole log."""
    folder = new_run_folder(spark, "refresh_cycle")
    return refresh.refresh_cycle(
        spark,
        [table_path(root, "booking_events")],
        f"{folder}/enriched",
        f"{folder}/checkpoints/enriched",
        f"{folder}/insights",
        f"{folder}/run_log",
        as_of,
    )


# The last hour of the month in three cycles: the time of each, and the last capture it takes.
LAST_CYCLES = (
    (dt.datetime(2026, 3, 30, 23, 0), 43140),
    (dt.datetime(2026, 3, 30, 23, 30), 43170),
    (dt.datetime(2026, 3, 31, 0, 0), 43200),
)


def scheduled_refreshes(spark: SparkSession, root: str, cycles=LAST_CYCLES) -> DataFrame:
    """What the insights table held after each of several scheduled cycles."""
    folder = new_run_folder(spark, "scheduled_refreshes")
    feed, log = read_table(spark, root, "booking_changes"), read_table(spark, root, "booking_events")
    seen = [schedule.run_cycle(feed, log, folder, as_of, up_to) for as_of, up_to in cycles]
    return functools.reduce(DataFrame.union, seen)


def snapshot_to_insights(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Capture ``bookings_prev`` to ``bookings_next``, append it, and rebuild the insights."""
    folder = new_run_folder(spark, "snapshot_to_insights")
    return refresh.snapshot_to_insights(
        spark,
        read_table(spark, root, "bookings_prev"),
        read_table(spark, root, "bookings_next"),
        [table_path(root, "booking_events")],
        f"{folder}/feed",
        folder,
        as_of,
    )
