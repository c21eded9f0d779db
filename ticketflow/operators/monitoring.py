"""Monitoring of the change log and of the scheduled jobs' run log."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions import percent_of, refresh_clock
from ticketflow.operators.changes import BLOCK_CAPTURES, capture_block, number_in_order

# ---- change log ----------------------------------------------------------------------


def change_volume_by_capture(log: DataFrame) -> DataFrame:
    """Per capture: its first append time and its rows by kind."""
    return log.groupBy("change_seq").agg(
        F.min("change_timestamp").alias("change_timestamp"),
        F.count(F.lit(1)).alias("change_rows"),
        F.count_if(F.col("change_action") == "INSERT").alias("inserts"),
        F.count_if(F.col("change_action") == "DELETE").alias("deletes"),
        F.count_if(F.col("change_action") == "UPDATE").alias("updates"),
        F.count_if(F.col("is_update")).alias("update_rows"),
    )


def change_latency(log: DataFrame) -> DataFrame:
    """Per capture: rows measured and the largest and mean delay from change to append, in seconds.

    Only rows carrying new values (``INSERT``, ``UPDATE``) with an ``updated_at`` count.
    """
    micros = F.expr("timestampdiff(MICROSECOND, updated_at, change_timestamp)")
    return (
        log.where(F.col("change_action").isin("INSERT", "UPDATE") & F.col("updated_at").isNotNull())
        .select("change_seq", (micros / F.lit(1_000_000.0)).alias("_latency"))
        .groupBy("change_seq")
        .agg(
            F.count(F.lit(1)).alias("measured_rows"),
            F.max("_latency").alias("max_latency_seconds"),
            F.avg("_latency").alias("mean_latency_seconds"),
        )
    )


def ingest_gaps(log: DataFrame, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Stretches of missing capture numbers, with the append times around each.

    The log is first reduced to one row per capture (a number that grows with elapsed
    time, one capture a minute, not with data volume). Each capture then gets its
    predecessor in capture order from :func:`number_in_order`, block by block, so no
    single task has to hold the whole capture history.
    """
    per_seq = log.groupBy("change_seq").agg(
        F.min("change_timestamp").alias("_first"), F.max("change_timestamp").alias("_last")
    )
    ordered = per_seq.select(
        F.lit(0).alias("_all"),
        "change_seq",
        "_first",
        F.struct(F.col("change_seq").alias("seq"), F.col("_last").alias("last")).alias("_here"),
    )
    numbered = number_in_order(ordered, "_all", ["change_seq"], "_here", capture_block(block_captures))
    prev = F.col("_previous")
    return numbered.where(prev.isNotNull() & (F.col("change_seq") - prev["seq"] > 1)).select(
        prev["seq"].alias("last_seq_before"),
        F.col("change_seq").alias("first_seq_after"),
        (F.col("change_seq") - prev["seq"] - 1).alias("missing_captures"),
        prev["last"].alias("last_change_before"),
        F.col("_first").alias("first_change_after"),
    )


def capture_volume_alerts(log: DataFrame, trailing: int = 1440, spreads: float = 3.0) -> DataFrame:
    """Captures whose row count departs strongly from the volume of the day before.

    The baseline of a capture is every logged capture among the ``trailing`` numbers up to
    the one logged before it. A capture is reported when it differs from their mean by
    more than ``spreads`` times the larger of their standard deviation and the square root
    of the mean, which allows for small counts. ``missing_captures`` before it are a sign
    of a stalled ingest, ``repeated_rows`` in it of a replayed one.
    """
    rows = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    volume = rows.groupBy("change_seq").agg(
        F.sum("_copies").alias("change_rows"), (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows")
    )
    # A baseline reaches into one block before its own, so each block also gets a copy of that.
    own = capture_block(trailing)
    near = volume.withColumn("_for", F.explode(F.array(own, own + 1)))
    day = Window.partitionBy("_for").orderBy("change_seq").rangeBetween(1 - trailing, 0)
    exact = F.col("change_rows").cast("decimal(18,0)")
    here = F.struct(
        F.col("change_seq").alias("seq"),
        F.sum(exact).over(day).cast("decimal(18,0)").alias("total"),
        F.sum(exact * exact).over(day).cast("decimal(30,0)").alias("squares"),
        F.count(F.lit(1)).over(day).cast("decimal(6,0)").alias("captures"),
    )
    known = near.withColumn("_here", here).where(F.col("_for") == own).withColumn("_all", F.lit(0)).drop("_for")
    numbered = number_in_order(known, "_all", ["change_seq"], "_here", own)
    before = F.col("_previous")
    # Both sides are multiplied by the number of captures and squared, so whole numbers decide.
    gap = F.col("change_rows").cast("decimal(18,0)") * before["captures"] - before["total"]
    spread = before["captures"] * before["squares"] - before["total"] * before["total"]
    limit = F.greatest(spread, before["captures"] * before["total"]) * F.lit(Decimal(str(spreads)) ** 2)
    mean = before["total"] / before["captures"]
    return numbered.where(gap * gap > limit).select(
        "change_seq",
        "change_rows",
        F.when(gap > 0, "HIGH").otherwise("LOW").alias("direction"),
        F.round(mean, 2).cast("decimal(20,2)").alias("trailing_mean"),
        (F.col("change_seq") - before["seq"] - 1).alias("missing_captures"),
        "repeated_rows",
    )


def _next_starts(times: DataFrame, starts: DataFrame) -> DataFrame:
    """For each ``change_timestamp`` of ``times``, the first ``start`` that is not before it.

    Times are put in order within each day; later days are looked up in one row per day.
    """
    both = times.select(F.col("change_timestamp").alias("_at"), "change_timestamp").unionByName(
        starts.select(F.col("start").alias("_at"), "start"), allowMissingColumns=True
    ).withColumn("_day", F.to_date("_at"))
    # Equal times belong to the range, so a start at the very time of a change counts.
    rest = Window.partitionBy("_day").orderBy("_at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    days = both.groupBy("_day").agg(F.min("start").alias("_first"))
    later = F.min("_first").over(Window.orderBy("_day").rowsBetween(1, Window.unboundedFollowing))
    found = both.withColumn("_today", F.min("start").over(rest)).join(days.select("_day", later.alias("_later")), "_day")
    return found.where(F.col("change_timestamp").isNotNull()).select(
        "change_timestamp", F.coalesce("_today", "_later").alias("start")
    )


def change_to_insights_delay(log: DataFrame, run_log: DataFrame, on_time_seconds: int = 180) -> DataFrame:
    """Per day of change: how long bookings took to reach the insights table.

    A change is in the insights with the first successful refresh that starts once the log
    holds it. ``not_refreshed`` changes still wait for one; they are not on time. Old values
    in ``DELETE`` rows are left out, and repeated rows of both tables count once.
    """
    changes = log.where(F.col("change_action").isin("INSERT", "UPDATE") & F.col("updated_at").isNotNull()).distinct()
    done = (F.col("name") == "refresh_insights") & (F.col("state") == "SUCCEEDED") & F.col("refresh_start_time").isNotNull()
    starts = run_log.where(done).select(F.col("refresh_start_time").alias("start")).distinct()
    # One row per append time: few, however many rows an append has.
    refreshed = changes.join(_next_starts(log.select("change_timestamp").distinct(), starts), "change_timestamp")
    delay = F.expr("timestampdiff(MICROSECOND, updated_at, start)") / F.lit(1_000_000.0)
    days = refreshed.select(F.to_date("updated_at").alias("change_date"), delay.alias("_delay")).groupBy("change_date").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("_delay").isNull()).alias("not_refreshed"),
        F.max("_delay").alias("max_delay_seconds"),
        F.avg("_delay").alias("mean_delay_seconds"),
        F.count_if(F.col("_delay") <= on_time_seconds).alias("_on_time"),
    )
    return days.withColumn("on_time_percent", percent_of("_on_time", "changes")).drop("_on_time")


# ---- run log -------------------------------------------------------------------------


def ingest_history(run_log: DataFrame, name: str = "ingest_changes", n: int | None = 10) -> DataFrame:
    """Runs of one job, newest scheduled time first; ``n=None`` returns all."""
    out = run_log.where(F.col("name") == name).orderBy(
        F.desc_nulls_last("scheduled_time"), F.desc_nulls_last("run_id")
    )
    return out if n is None else out.limit(n)


def refresh_history(run_log: DataFrame, name: str = "refresh_enriched", n: int | None = 5) -> DataFrame:
    """Refreshes of one table, newest start first; skipped runs (no start) last."""
    out = run_log.where(F.col("name") == name).orderBy(
        F.desc_nulls_last("refresh_start_time"), F.desc_nulls_last("run_id")
    )
    return out if n is None else out.limit(n)


def run_failure_summary(run_log: DataFrame) -> DataFrame:
    """Per job and day of the schedule: runs and outcomes, and the failure rate."""
    agg = (
        run_log.distinct()
        .groupBy("name", F.to_date("scheduled_time").alias("run_date"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("state") == "SUCCEEDED").alias("succeeded"),
            F.count_if(F.col("state") == "FAILED").alias("failed"),
            F.count_if(F.col("state") == "SKIPPED").alias("skipped"),
            F.count_if(F.col("state") == "CANCELLED").alias("cancelled"),
        )
    )
    return agg.withColumn("failure_rate_percent", percent_of("failed", "runs"))


def job_freshness(run_log: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per job: last successful start, its age in whole minutes at ``as_of``, failures since,
    and the state of the latest scheduled run.

    Two aggregations by job name with a join between them; the per-job summary has one
    row per job, so adaptive execution broadcasts it, and no job's runs meet in one task.
    """
    clock = refresh_clock(as_of)
    runs = run_log.distinct().where(F.col("scheduled_time") <= clock)
    ok = F.col("state") == "SUCCEEDED"
    summary = runs.groupBy("name").agg(
        F.max(F.when(ok, F.col("refresh_start_time"))).alias("last_success_start"),
        F.max(F.when(ok, F.col("scheduled_time"))).alias("_last_success_sched"),
        F.max_by("state", F.struct("scheduled_time", "run_id")).alias("last_state"),
    )
    failures = (
        runs.where(F.col("state") == "FAILED")
        .select("name", "scheduled_time")
        .join(summary.select("name", "_last_success_sched"), on="name")
        .where(
            F.col("_last_success_sched").isNull()
            | (F.col("scheduled_time") > F.col("_last_success_sched"))
        )
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("_failures"))
    )
    minutes = F.floor(F.expr("timestampdiff(MICROSECOND, last_success_start, _clock)") / F.lit(60_000_000))
    return (
        summary.join(failures, on="name", how="left")
        .withColumn("_clock", clock)
        .select(
            "name",
            "last_success_start",
            minutes.cast("bigint").alias("minutes_since_success"),
            F.coalesce(F.col("_failures"), F.lit(0)).cast("bigint").alias("failures_since_success"),
            "last_state",
        )
    )
