"""The scheduled cycle: ingest, enrich and refresh one insights table, again and again.

A cycle is known by its time. Each of its four steps commits one batch under that time to a
table below the same root:

- ``log``: the feed's captures that the log did not have yet,
- ``enriched``: the enrichment of what the log has gained, laid out by show date,
- ``day_totals``: the stored totals plus the new rows and those whose show time has passed,
- ``insights``: the table that dashboards read, replaced as a whole.

A step that is committed is not repeated, so running a finished cycle again changes nothing.
When a cycle fails, readers keep the insights of the one before, and the next cycle also
takes what the failed one left undone.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.functions import refresh_clock
from ticketflow.functions.time_parts import as_datetime
from ticketflow.operators import enrich as enrich_ops
from ticketflow.operators import insights as insight_ops
from ticketflow.operators.changes import stamp_changes
from ticketflow.streaming.snapshots import (
    committed_folders,
    is_committed,
    latest_committed_batch,
    read_batches,
    read_latest,
    write_snapshot,
)


def _cycle_number(as_of: dt.datetime) -> int:
    """Microseconds since 1970."""
    return calendar.timegm(as_of.timetuple()) * 1_000_000 + as_of.microsecond


def _cycle_time(number: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=number)


def _last_capture(rows: DataFrame) -> int:
    return int(rows.agg(F.max("change_seq")).first()[0] or 0)


def _ingest(feed: DataFrame, log: DataFrame, root: str, cycle: int, up_to: int | None) -> None:
    spark, own = feed.sparkSession, f"{root}/log"
    taken = list(committed_folders(spark, own).values())
    # Later captures have larger numbers, so the cycles' own rows decide once there are any.
    last = _last_capture(read_batches(spark, own, taken, schemas.LOG_SCHEMA)) if taken else 0
    new = feed.where(F.col("change_seq") > (last or _last_capture(log)))
    new = new if up_to is None else new.where(F.col("change_seq") <= up_to)
    write_snapshot(stamp_changes(new, _cycle_time(cycle)), own, cycle)


def _enrich(log: DataFrame, root: str, cycle: int) -> None:
    spark = log.sparkSession
    done = latest_committed_batch(spark, f"{root}/enriched")
    new = committed_folders(spark, f"{root}/log", after=done)
    rows = read_batches(spark, f"{root}/log", list(new.values()), schemas.LOG_SCHEMA)
    enriched = enrich_ops.enrich_stored(rows if done is not None else log.unionByName(rows))
    # Few files per date, and a date with very many bookings is still split.
    write_snapshot(enriched.hint("rebalance", "booking_date_only"), f"{root}/enriched", cycle, ["booking_date_only"])


def _add_totals(log: DataFrame, root: str, cycle: int) -> None:
    spark, own = log.sparkSession, f"{root}/enriched"
    done, folders = latest_committed_batch(spark, f"{root}/day_totals"), committed_folders(spark, own)
    schema, date, now = enrich_ops.enrich_stored(log).schema, F.col("booking_date"), _cycle_time(cycle)
    new = [folder for batch, folder in folders.items() if done is None or batch > done]
    rows = read_batches(spark, own, new, schema).where(date.isNull() | (date <= refresh_clock(now)))
    if done is not None:
        # Of what was counted before, only the dates that the clock has passed are opened.
        old, last = [folder for batch, folder in folders.items() if batch <= done], _cycle_time(done)
        days = F.col("booking_date_only").between(F.lit(last.date()), F.lit(now.date()))
        passed = (date > refresh_clock(last)) & (date <= refresh_clock(now))
        rows = rows.unionByName(read_batches(spark, own, old, schema).where(days & passed))
    totals = insight_ops.day_totals(enrich_ops.valid_only(enrich_ops.with_validity(rows, now)))
    if done is not None:
        totals = insight_ops.add_day_totals(read_latest(spark, f"{root}/day_totals"), totals)
    write_snapshot(totals, f"{root}/day_totals", cycle)


def live_insights(spark: SparkSession, root: str) -> DataFrame | None:
    """The insights table as a dashboard sees it now; ``None`` before the first cycle."""
    found = read_latest(spark, f"{root}/insights")
    return None if found is None else found.select(*schemas.INSIGHT_COLUMNS)


def run_cycle(feed: DataFrame, log: DataFrame, root: str, as_of: dt.datetime | str, up_to: int | None = None) -> DataFrame:
    """Run the cycle of time ``as_of`` and return the insights table after it.

    ``log`` is the change log from before the first cycle; what the cycles ingest is kept
    under ``root``. ``up_to`` leaves later captures of the feed to later cycles. Cycles run
    one at a time, in the order of their times; an earlier one that was never run is refused.
    """
    spark, cycle = feed.sparkSession, _cycle_number(as_datetime(as_of))
    last = latest_committed_batch(spark, f"{root}/insights")
    if last is not None and cycle < last and not is_committed(spark, f"{root}/insights", cycle):
        raise ValueError(f"a later cycle than {as_of} has run already")
    steps = {
        "log": lambda: _ingest(feed, log, root, cycle, up_to),
        "enriched": lambda: _enrich(log, root, cycle),
        "day_totals": lambda: _add_totals(log, root, cycle),
        "insights": lambda: write_snapshot(
            insight_ops.insights_from_totals(read_latest(spark, f"{root}/day_totals"), as_of), f"{root}/insights", cycle
        ),
    }
    for table, step in steps.items():
        if not is_committed(spark, f"{root}/{table}", cycle):
            step()
    return live_insights(spark, root)
