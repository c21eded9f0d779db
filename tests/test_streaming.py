"""Streams equal batch results for any split into micro-batches and survive restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import compare
from ticketflow import schemas
from ticketflow.operators import enrich as enrich_ops
from ticketflow.operators import insights as insight_ops
from ticketflow.operators import reports
from ticketflow.plans.reference_sql import job_sql
from ticketflow.sources.tables import read_table, table_path
from ticketflow.streaming import aggregates
from ticketflow.streaming.enriched import refresh_enriched
from ticketflow.streaming.ingest import ingest_changes, read_log
from ticketflow.streaming.snapshots import read_latest

AS_OF = dt.datetime(2026, 3, 31)


def _split_log(spark, root, folder, parts=4):
    """Write the log as several files, each a range of captures, so a stream reads it in steps."""
    log = read_table(spark, root, "booking_events")
    bounds = log.agg(F.min("change_seq"), F.max("change_seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = log.where((F.col("change_seq") >= lo + i * step) & (F.col("change_seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return f"{folder}/log"


@pytest.fixture(scope="module")
def split_log(spark, sf001):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return _split_log(spark, sf001, folder)


def _stream_over_steps(spark, split_log, scratch, build):
    from ticketflow.sources.tables import read_stream
    from ticketflow.streaming.aggregates import run_complete

    log = read_stream(spark, split_log, schemas.LOG_SCHEMA, max_files_per_trigger=1)
    query = run_complete(build(log), f"{scratch}/out", f"{scratch}/ck", trigger=None)
    query.awaitTermination()
    batches = [p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(batches) >= 4
    return read_latest(spark, f"{scratch}/out")


def test_stream_insights_equal_batch_over_micro_batches(spark, sf001, split_log, scratch):
    got = _stream_over_steps(spark, split_log, scratch, lambda log: aggregates.insights_stream(log, AS_OF))
    expected = insight_ops.movie_insights_from_log(read_table(spark, sf001, "booking_events"), AS_OF)
    cols = [c for c in schemas.INSIGHT_COLUMNS if c != "refresh_timestamp"]
    assert got.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(got.select(cols)).count() == 0


def test_stream_daily_trend_equals_batch(spark, sf001, split_log, scratch):
    got = _stream_over_steps(spark, split_log, scratch, aggregates.daily_trend_stream)
    assert compare(got, sf001, job_sql()["daily_trend"]) is None


def test_stream_key_metrics_and_quality(spark, sf001, split_log, scratch):
    km = _stream_over_steps(spark, split_log, scratch + "/km", aggregates.key_metrics_stream)
    expected = reports.key_metrics(enrich_ops.enrich_stored(read_table(spark, sf001, "booking_events")))
    assert km.collect() == expected.collect()
    qr = _stream_over_steps(spark, split_log, scratch + "/qr", lambda log: aggregates.quality_report_stream(log, AS_OF))
    assert compare(qr, sf001, job_sql()["quality_report"]) is None


def test_enriched_restart_adds_no_duplicates(spark, sf001, split_log, scratch):
    out, ck = f"{scratch}/enriched", f"{scratch}/ck"
    refresh_enriched(spark, split_log, out, ck, trigger=None).awaitTermination()
    first = spark.read.parquet(out).count()
    refresh_enriched(spark, split_log, out, ck, trigger=None).awaitTermination()
    assert spark.read.parquet(out).count() == first
    expected = enrich_ops.enrich_stored(read_table(spark, sf001, "booking_events"))
    assert first == expected.count()


def test_ingest_twice_appends_nothing_more(spark, sf001, scratch):
    feed = table_path(sf001, "booking_changes")
    existing = [table_path(sf001, "booking_events")]
    log, ck = f"{scratch}/log", f"{scratch}/ck"
    ingest_changes(spark, feed, log, ck, trigger=None, existing_log=existing).awaitTermination()
    rows = read_log(spark, [log])
    n = rows.count()
    assert n > 0
    assert rows.where(F.col("change_action").isNull()).count() == 0
    per_capture = rows.groupBy("change_seq").agg(F.count_distinct("change_timestamp").alias("stamps"))
    assert per_capture.where("stamps > 1").count() == 0
    ingest_changes(spark, feed, log, ck, trigger=None, existing_log=existing).awaitTermination()
    assert read_log(spark, [log]).count() == n


def test_stream_state_survives_restart(spark, sf001, scratch):
    """Half of the log, stop, the other half, restart on the same checkpoint: equals batch."""
    from ticketflow.sources.tables import read_stream
    from ticketflow.streaming.aggregates import run_complete

    log = read_table(spark, sf001, "booking_events")
    middle = log.agg(F.percentile_approx("change_seq", 0.5)).first()[0]
    src = f"{scratch}/log"
    log.where(F.col("change_seq") <= middle).write.mode("append").parquet(src)

    def start():
        stream = read_stream(spark, src, schemas.LOG_SCHEMA)
        return run_complete(aggregates.insights_stream(stream, AS_OF), f"{scratch}/out", f"{scratch}/ck", trigger=None)

    start().awaitTermination()
    log.where(F.col("change_seq") > middle).write.mode("append").parquet(src)
    start().awaitTermination()
    got = read_latest(spark, f"{scratch}/out")
    expected = insight_ops.movie_insights_from_log(log, AS_OF)
    cols = [c for c in schemas.INSIGHT_COLUMNS if c != "refresh_timestamp"]
    assert got.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(got.select(cols)).count() == 0


def test_merge_on_read_with_compaction_and_restart(spark, sf001, scratch):
    from ticketflow.sources.sinks import publish_capture
    from ticketflow.streaming.ingest import last_logged_capture
    from ticketflow.streaming.upsert import compact_current_bookings, current_bookings, upsert_current_bookings

    initial = table_path(sf001, "bookings_prev")
    after = last_logged_capture(spark, [table_path(sf001, "booking_events")])
    feed = read_table(spark, sf001, "booking_changes").select(*schemas.FEED_COLUMNS)
    seqs = feed.where(F.col("change_seq") > after).select("change_seq").distinct()
    middle = seqs.agg(F.percentile_approx("change_seq", 0.5)).first()[0]
    feed_dir, table, ck = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ck"

    publish_capture(feed.where(F.col("change_seq") <= middle), feed_dir)
    upsert_current_bookings(spark, feed_dir, table, ck, after, None).awaitTermination()
    compact_current_bookings(spark, table, initial)
    publish_capture(feed.where(F.col("change_seq") > middle), feed_dir)
    upsert_current_bookings(spark, feed_dir, table, ck, after, None).awaitTermination()

    expected = read_table(spark, sf001, "bookings_next")
    on_read = current_bookings(spark, table, initial)
    assert on_read.exceptAll(expected).count() == 0 and expected.exceptAll(on_read).count() == 0
    compacted = compact_current_bookings(spark, table, initial)
    assert compacted.exceptAll(expected).count() == 0 and expected.exceptAll(compacted).count() == 0
    upsert_current_bookings(spark, feed_dir, table, ck, after, None).awaitTermination()
    again = current_bookings(spark, table, initial)
    assert again.count() == expected.count()


def test_date_partitioned_enriched_table_prunes(spark, sf001, scratch):
    from ticketflow.operators import reports
    from ticketflow.streaming.enriched import read_enriched

    out = f"{scratch}/enriched"
    refresh_enriched(
        spark, table_path(sf001, "booking_events"), out, f"{scratch}/ck", None, partition_by=("booking_date_only",)
    ).awaitTermination()
    stored = read_enriched(spark, out, AS_OF)
    assert stored.columns == schemas.ENRICHED_COLUMNS
    view = reports.filtered_bookings(stored, dt.date(2026, 3, 10), dt.date(2026, 3, 20), "CANCELLED", "M0107")
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(booking_date_only" in plan
    assert compare(view, sf001, job_sql()["filtered_bookings"]) is None
    full = enrich_ops.enrich_bookings(read_table(spark, sf001, "booking_events"), AS_OF)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def test_streams_on_odd_tables(spark, odd):
    from ticketflow.plans import jobs, stream_jobs

    cols = [c for c in schemas.INSIGHT_COLUMNS if c != "refresh_timestamp"]
    streamed = stream_jobs.stream_insights(spark, odd).select(cols)
    batch = jobs.movie_insights(spark, odd, write=False).select(cols)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    appended = stream_jobs.ingest_changes(spark, odd)
    last = read_table(spark, odd, "booking_events").agg(F.max("change_seq")).first()[0]
    expected = read_table(spark, odd, "booking_changes").where(
        (F.col("change_seq") > last) & F.col("change_action").isNotNull()
    )
    feed_cols = [c for c in appended.columns if c != "change_timestamp"]
    assert appended.select(feed_cols).exceptAll(expected.select(feed_cols)).count() == 0
    assert expected.select(feed_cols).exceptAll(appended.select(feed_cols)).count() == 0

    counts = stream_jobs.stream_change_counts(spark, odd)
    assert compare(counts, odd, job_sql()["stream_change_counts"]) is None
