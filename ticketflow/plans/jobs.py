"""Ready-made jobs over a folder of booking tables.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``booking_events``, ``booking_changes``, ``bookings_prev``, ``bookings_next``,
``rentals_fact``, ``task_runs``) and returns a DataFrame. Parameters are keyword
arguments; their defaults describe the month-end report of a 30-day log that starts on
2026-03-01. Jobs that write tables put them in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.functions.time_parts import date_literal, timestamp_literal
from ticketflow.operators import changes as change_ops
from ticketflow.operators import enrich as enrich_ops
from ticketflow.operators import history as history_ops
from ticketflow.operators import insights as insight_ops
from ticketflow.operators import monitoring
from ticketflow.operators import reports
from ticketflow.operators import summaries
from ticketflow.plans import alerts, dashboard, lineage
from ticketflow.plans.booking_history import update_history
from ticketflow.sources import mutations
from ticketflow.sources.sinks import export_csv, publish_capture, read_csv_export, save_as_table
from ticketflow.sources.tables import new_run_folder, read_table

# Clock of the month-end report.
REPORT_AS_OF = dt.datetime(2026, 3, 31, 0, 0, 0)
# Date range of the dashboard's default view: the whole month.
MONTH_START = dt.date(2026, 3, 1)
MONTH_END = dt.date(2026, 3, 31)


# ---- inputs --------------------------------------------------------------------------


def log_table(spark: SparkSession, root: str) -> DataFrame:
    """The change log table of the folder, with its declared types."""
    return read_table(spark, root, "booking_events")


def enriched_log(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The change log enriched at ``as_of`` (silver rows with the validity flag)."""
    return enrich_ops.enrich_bookings(log_table(spark, root), as_of)


def _written(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    """Write ``df`` to a fresh run folder as the catalog table ``table``; return it read back."""
    path = save_as_table(df, table, f"{new_run_folder(spark, job)}/{table}")
    return spark.read.parquet(path).select(*df.columns)


# ---- enrichment and insights ---------------------------------------------------------


def enrich_bookings(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Silver rows of the whole change log at ``as_of``."""
    return enriched_log(spark, root, as_of)


def movie_insights(spark: SparkSession, root: str, as_of=REPORT_AS_OF, write: bool = True) -> DataFrame:
    """Gold over the whole change log at ``as_of``, written as the insights table."""
    gold = insight_ops.movie_insights(enriched_log(spark, root, as_of), as_of)
    return _written(spark, gold, "movie_insights", "movie_booking_insights") if write else gold


def movie_daily_insights(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Insights per movie and show date, for trend views of one title."""
    return insight_ops.movie_daily_insights(enriched_log(spark, root, as_of), as_of)


def movie_insights_current(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Insights over the current bookings rebuilt from the log: each live booking counts once."""
    current = change_ops.current_state(log_table(spark, root))
    return insight_ops.movie_insights_from_log(current, as_of)


def movie_insights_single(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Insights over the log read in the one-row update encoding."""
    single = change_ops.collapse_updates(log_table(spark, root))
    return insight_ops.movie_insights_from_log(single, as_of)


def insights_at_capture(
    spark: SparkSession, root: str, seq: int = 30000, as_of=dt.datetime(2026, 3, 21, 20, 0, 0)
) -> DataFrame:
    """Insights as they stood right after capture ``seq``, at that capture's clock."""
    log = log_table(spark, root).where(F.col("change_seq") <= seq)
    return insight_ops.movie_insights_from_log(log, as_of)


def future_bookings_admitted(
    spark: SparkSession, root: str, t1=REPORT_AS_OF, t2=dt.datetime(2026, 4, 7, 0, 0, 0)
) -> DataFrame:
    """Per movie, the rows that turn valid when the clock moves from ``t1`` to ``t2``."""
    enriched = enrich_ops.enrich_stored(log_table(spark, root))
    return reports.future_bookings_admitted(enriched, t1, t2)


def quality_report(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Data-quality report of the raw change log."""
    return enrich_ops.quality_report(log_table(spark, root), as_of)


def quarantine_malformed(spark: SparkSession, root: str) -> DataFrame:
    """The log rows enrichment drops, with their first failed rule, written to a quarantine table."""
    rejected = enrich_ops.quarantine_malformed(log_table(spark, root))
    return _written(spark, rejected, "quarantine_malformed", "booking_events_quarantine")


# ---- reports over the enriched log ---------------------------------------------------


def bookings_by_hour(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Bookings and revenue per hour of the show time."""
    return reports.bookings_by_hour(enriched_log(spark, root, as_of))


def bookings_by_weekday(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Bookings and revenue per weekday of the show time (Sunday 0)."""
    return reports.bookings_by_weekday(enriched_log(spark, root, as_of))


def weekday_hour_grid(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Bookings and revenue per weekday and hour, the cells of a peak-time heat map."""
    return reports.weekday_hour_grid(enriched_log(spark, root, as_of))


def revenue_by_category(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Bookings and revenues per status, size and price category, in one result."""
    return reports.revenue_by_category(enriched_log(spark, root, as_of))


def top_time_slots(spark: SparkSession, root: str, as_of=REPORT_AS_OF, k: int = 3) -> DataFrame:
    """Each movie's ``k`` best hours by active revenue over valid bookings."""
    valid = enrich_ops.valid_only(enriched_log(spark, root, as_of))
    return reports.top_time_slots(valid, k)


def customer_patterns(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per customer: bookings, tickets, spend, distinct movies and cancellation rate."""
    return reports.customer_patterns(enriched_log(spark, root, as_of))


def daily_trend(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Bookings, revenues and cancellation rate per show date."""
    return reports.daily_trend(enriched_log(spark, root, as_of))


def recent_enriched(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Enriched rows with their categories and revenues, newest change first."""
    return reports.recent_enriched(enriched_log(spark, root, as_of))


def approx_movie_reach(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Estimated distinct customers per movie over valid bookings."""
    return reports.approx_movie_reach(enrich_ops.valid_only(enriched_log(spark, root, as_of)))


def approx_daily_customers(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Estimated distinct customers per show date."""
    return reports.approx_daily_customers(enriched_log(spark, root, as_of))


def returning_customers(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Estimated customers that every two weeks have in common, from stored daily summaries."""
    daily = summaries.daily_customers(enriched_log(spark, root, as_of))
    return summaries.returning_customers(_written(spark, daily, "returning_customers", "daily_customers"))


# The month, its second week and one day.
AMOUNT_RANGES = (
    (MONTH_START, MONTH_END),
    (dt.date(2026, 3, 8), dt.date(2026, 3, 14)),
    (dt.date(2026, 3, 20), dt.date(2026, 3, 20)),
)


def booking_amount_percentiles(spark: SparkSession, root: str, as_of=REPORT_AS_OF, ranges=AMOUNT_RANGES) -> DataFrame:
    """Typical and high booking amounts for ranges of show dates, from stored daily summaries."""
    daily = summaries.daily_amounts(enriched_log(spark, root, as_of))
    return summaries.amount_percentiles(_written(spark, daily, "booking_amount_percentiles", "daily_amounts"), ranges)


# ---- the dashboard -------------------------------------------------------------------


def filtered_bookings(
    spark: SparkSession,
    root: str,
    as_of=REPORT_AS_OF,
    start=dt.date(2026, 3, 10),
    end=dt.date(2026, 3, 20),
    status: str = "CANCELLED",
    movie_id: str = "M0107",
) -> DataFrame:
    """The detail view for one filter choice."""
    return reports.filtered_bookings(enriched_log(spark, root, as_of), start, end, status, movie_id)


def default_view(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The detail view with the dashboard's defaults: the whole month, every status and movie."""
    return reports.filtered_bookings(enriched_log(spark, root, as_of), MONTH_START, MONTH_END)


def key_metrics(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The four headline figures of the default dashboard view."""
    return reports.key_metrics(default_view(spark, root, as_of))


def key_metrics_text(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The headline figures as display text, with the refresh time."""
    return reports.key_metrics_text(reports.key_metrics(default_view(spark, root, as_of)), as_of)


def revenue_by_status(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Gross revenue per booking status in the default dashboard view."""
    return reports.revenue_by_status(default_view(spark, root, as_of))


def status_distribution(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rows and share per booking status in the default view, largest first."""
    return reports.status_distribution(default_view(spark, root, as_of))


def movie_performance(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per-movie bookings, gross revenue and tickets in the default view."""
    return reports.movie_performance(default_view(spark, root, as_of))


def movies_by_revenue(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Movie performance, highest revenue first."""
    return reports.movies_by_revenue(reports.movie_performance(default_view(spark, root, as_of)))


def movie_list(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The movies offered in the dashboard's movie filter."""
    return reports.distinct_movies(movie_insights(spark, root, as_of, write=False))


def insights_leaderboard(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The dashboard's insights table, highest active revenue first."""
    return reports.insights_leaderboard(movie_insights(spark, root, as_of, write=False))


def export_filtered_csv(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Export the default detail view to ``movie_bookings_<export time>`` and read it back."""
    view = default_view(spark, root, as_of)
    folder = export_csv(view, new_run_folder(spark, "export_filtered_csv"), as_of)
    return read_csv_export(spark, folder, view.schema)


# ---- change log: state, history and hygiene ------------------------------------------


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The bookings table rebuilt from the whole change log."""
    return change_ops.current_state(log_table(spark, root))


def state_at_time(spark: SparkSession, root: str, at=dt.datetime(2026, 3, 15, 12, 0, 0)) -> DataFrame:
    """The bookings table as it stood at ``at``, rebuilt from the change log."""
    return change_ops.state_at_time(log_table(spark, root), at)


def key_metrics_current(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Headline figures over the current bookings, each counted once."""
    current = change_ops.current_state(log_table(spark, root))
    return reports.key_metrics(enrich_ops.enrich_bookings(current, as_of))


def customer_retention(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per customer: current bookings, show dates, and the share of bookings kept."""
    current = change_ops.current_state(log_table(spark, root))
    return reports.customer_retention(enrich_ops.enrich_bookings(current, as_of))


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Each booking's changes in order, with versions and previous statuses."""
    return change_ops.audit_trail(log_table(spark, root))


def booking_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every booking with its validity period, written as the history table."""
    return update_history(spark, log_table(spark, root), new_run_folder(spark, "booking_history"))


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """What moved active revenue on each day of the log, each booking counted once."""
    return history_ops.revenue_bridge(log_table(spark, root))


def rebooking_after_cancellation(spark: SparkSession, root: str) -> DataFrame:
    """Every cancellation with the customer's next new booking."""
    versions = history_ops.booking_versions(history_ops.capture_states(log_table(spark, root)))
    return history_ops.rebooking_after_cancellation(versions)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status moves by change type over the audit trail."""
    return change_ops.status_transitions(change_ops.audit_trail(log_table(spark, root)))


def net_changes_between_captures(spark: SparkSession, root: str, a: int = 40000, b: int = 43110) -> DataFrame:
    """The net change rows between captures ``a`` and ``b``."""
    return change_ops.net_changes_between_captures(log_table(spark, root), a, b)


def reconcile_log_with_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Bookings on which the rebuilt log and ``bookings_prev`` disagree."""
    return change_ops.reconcile_log_with_snapshot(
        log_table(spark, root), read_table(spark, root, "bookings_prev")
    )


def resync_change_log(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Append what the log lacks to agree with ``bookings_next``, as one capture at ``as_of``."""
    log = log_table(spark, root)
    rows = change_ops.correcting_changes(log, read_table(spark, root, "bookings_next"))
    rows = change_ops.stamp_changes(rows.withColumn("change_seq", F.lit(_next_capture_number(log))), as_of)
    added = f"{new_run_folder(spark, 'resync_change_log')}/booking_events"
    publish_capture(rows, added)
    return spark.read.schema(schemas.LOG_SCHEMA).parquet(added)


def movies_booked_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of movies that the same customers book, over current bookings."""
    current = enrich_ops.drop_malformed(change_ops.current_state(log_table(spark, root)))
    return reports.movies_booked_together(current)


def change_to_insights_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how long booking changes took to reach the insights table."""
    return monitoring.change_to_insights_delay(log_table(spark, root), read_table(spark, root, "task_runs"))


def cancellation_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per movie: cancellations, mean hours before the show, and the share that came late."""
    return change_ops.cancellation_lead_time(log_table(spark, root))


def dedupe_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The log without repeated rows, written as a new table."""
    return _written(
        spark, change_ops.dedupe_change_log(log_table(spark, root)), "dedupe_change_log", "booking_events_deduplicated"
    )


def duplicate_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Change-log rows that occur more than once, with their number of copies."""
    return change_ops.duplicate_change_rows(log_table(spark, root))


def pending_changes(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows of captures the log has not taken yet."""
    return change_ops.pending_changes(read_table(spark, root, "booking_changes"), log_table(spark, root))


def pending_change_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of feed rows the log has not taken yet."""
    return change_ops.pending_change_count(read_table(spark, root, "booking_changes"), log_table(spark, root))


def latest_changes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` newest change events."""
    order = [
        F.desc_nulls_last("change_timestamp"),
        F.desc_nulls_last("change_seq"),
        F.asc_nulls_last("booking_id"),
        F.asc_nulls_last("change_action"),
        *[
            F.asc_nulls_last(c)
            for c in schemas.LOG_COLUMNS
            if c not in ("change_timestamp", "change_seq", "booking_id", "change_action")
        ],
    ]
    return reports.preview(log_table(spark, root), n, order)


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` log rows in capture order."""
    order = [
        F.asc_nulls_last("change_seq"),
        F.asc_nulls_last("booking_id"),
        F.asc_nulls_last("change_action"),
        *[
            F.asc_nulls_last(c)
            for c in schemas.LOG_COLUMNS
            if c not in ("change_seq", "booking_id", "change_action")
        ],
    ]
    return reports.preview(log_table(spark, root), n, order)


def change_volume_by_capture(spark: SparkSession, root: str) -> DataFrame:
    """Per capture: rows received by kind."""
    return monitoring.change_volume_by_capture(log_table(spark, root))


def change_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per capture: largest and mean delay from change to append."""
    return monitoring.change_latency(log_table(spark, root))


def capture_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Captures with far more or fewer rows than the day before them."""
    return monitoring.capture_volume_alerts(log_table(spark, root))


def ingest_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of missing captures in the change log."""
    return monitoring.ingest_gaps(log_table(spark, root))


# ---- snapshot capture and mutation ---------------------------------------------------


def _next_capture_number(feed: DataFrame) -> int:
    """One above the largest capture number in ``feed``."""
    last = feed.agg(F.max("change_seq")).first()[0]
    return int(last or 0) + 1


def _capture_to_feed(spark: SparkSession, root: str, encoding: str, job: str) -> DataFrame:
    """Capture ``bookings_prev`` to ``bookings_next`` and publish it to a new feed."""
    prev = read_table(spark, root, "bookings_prev")
    nxt = read_table(spark, root, "bookings_next")
    rows = change_ops.capture_changes(prev, nxt, key="booking_id", encoding=encoding)
    seq = _next_capture_number(read_table(spark, root, "booking_changes"))
    capture = rows.withColumn("change_seq", F.lit(seq).cast("bigint"))
    feed = f"{new_run_folder(spark, job)}/booking_changes"
    publish_capture(capture.select(*schemas.FEED_COLUMNS), feed)
    written = spark.read.parquet(feed).where(F.col("change_seq") == seq)
    return written.select(*schemas.BOOKING_COLUMNS, "change_action", "is_update")


def capture_changes(spark: SparkSession, root: str) -> DataFrame:
    """Net changes from ``bookings_prev`` to ``bookings_next``, written to the feed as one capture."""
    return _capture_to_feed(spark, root, "pair", "capture_changes")


def capture_changes_single(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`capture_changes`, with each update as one ``UPDATE`` row."""
    return _capture_to_feed(spark, root, "single", "capture_changes_single")


def insert_bookings(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Append the feed's plain inserts as a client would supply them; write the new table."""
    table = read_table(spark, root, "bookings_prev")
    new = read_table(spark, root, "booking_changes").where(
        (F.col("change_action") == "INSERT") & (F.col("is_update") == F.lit(False))
    ).select("booking_id", "customer_id", "movie_id", "booking_date", "status", "ticket_count", "ticket_price")
    return _written(spark, mutations.insert_rows(table, new, as_of), "insert_bookings", "bookings")


def cancel_bookings(
    spark: SparkSession,
    root: str,
    movie_id: str = "M0107",
    show_date: dt.date = dt.date(2026, 3, 20),
    as_of=REPORT_AS_OF,
) -> DataFrame:
    """Cancel every booking of one screening day of a movie; write the new table."""
    table = read_table(spark, root, "bookings_prev")
    day = date_literal(show_date)
    cond = (F.col("movie_id") == movie_id) & (F.to_date("booking_date") == day)
    updated = mutations.update_where(
        table, cond, {"status": F.lit("CANCELLED"), "updated_at": timestamp_literal(as_of)}
    )
    return _written(spark, updated, "cancel_bookings", "bookings")


def delete_bookings(spark: SparkSession, root: str, cutoff=dt.datetime(2026, 3, 15, 0, 0, 0)) -> DataFrame:
    """Delete cancelled bookings whose show time is before ``cutoff``; write the new table."""
    table = read_table(spark, root, "bookings_prev")
    cond = (F.col("status") == "CANCELLED") & (F.col("booking_date") < timestamp_literal(cutoff))
    return _written(spark, mutations.delete_where(table, cond), "delete_bookings", "bookings")


# ---- rentals and run log -------------------------------------------------------------


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total and mean payment per customer key, written as the table ``rental_cust_agg``."""
    agg = reports.customer_spend(read_table(spark, root, "rentals_fact"))
    return _written(spark, agg, "customer_spend", "rental_cust_agg")


def ingest_history(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent runs of the ingest job."""
    return monitoring.ingest_history(read_table(spark, root, "task_runs"), "ingest_changes", n)


def refresh_history(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` most recent refreshes of the enriched table."""
    return monitoring.refresh_history(read_table(spark, root, "task_runs"), "refresh_enriched", n)


def run_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily run outcomes and failure rate per scheduled job."""
    return monitoring.run_failure_summary(read_table(spark, root, "task_runs"))


def job_freshness(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per scheduled job: last success, its age at ``as_of`` and failures since."""
    return monitoring.job_freshness(read_table(spark, root, "task_runs"), as_of)


# ---- dashboard request, lineage and alerts -------------------------------------------


def dashboard_request(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """All panels of one dashboard request with the default filters, export included:
    panel, row position, label and value of everything shown."""
    enriched = enriched_log(spark, root, as_of)
    gold = insight_ops.movie_insights(enriched, as_of)
    panels = dashboard.dashboard_request(
        enriched,
        gold,
        dashboard.DashboardFilters(MONTH_START, MONTH_END),
        as_of,
        export_root=new_run_folder(spark, "dashboard_request"),
    )
    return dashboard.panel_values(panels, spark)


def data_lineage(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per change row behind the insights: its movie, capture, contributions and booking."""
    return lineage.insight_lineage(log_table(spark, root), as_of)


def unusual_pattern_alerts(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Booking and cancellation spikes per movie and show date."""
    return alerts.unusual_pattern_alerts(enriched_log(spark, root, as_of))
