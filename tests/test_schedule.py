"""Scheduled cycles: each is committed once, and a failed one leaves the old table readable."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketflow.operators import insights as insight_ops
from ticketflow.plans import schedule
from ticketflow.plans.stream_jobs import LAST_CYCLES
from ticketflow.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cycles_repeat_fail_and_catch_up(spark, odd, scratch, monkeypatch):
    feed, log = read_table(spark, odd, "booking_changes"), read_table(spark, odd, "booking_events")
    (one, first), (two, second), (three, third) = LAST_CYCLES
    after_one = schedule.run_cycle(feed, log, scratch, one, first)
    assert same(schedule.run_cycle(feed, log, scratch, one, first), after_one)

    def broken(*_):
        raise RuntimeError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(schedule, "_add_totals", broken)
        schedule.run_cycle(feed, log, scratch, two, second)
    assert same(schedule.live_insights(spark, scratch), after_one)

    # The next cycle also takes what the failed one had ingested.
    after_three = schedule.run_cycle(feed, log, scratch, three, third)
    with pytest.raises(ValueError):
        schedule.run_cycle(feed, log, scratch, two, second)
    assert same(schedule.run_cycle(feed, log, scratch, one, first), after_three)
    last = log.agg(F.max("change_seq")).first()[0]
    taken = feed.where((F.col("change_seq") > last) & (F.col("change_seq") <= third) & F.col("change_action").isNotNull())
    whole = log.unionByName(taken.withColumn("change_timestamp", F.lit(three).cast("timestamp_ntz")))
    assert taken.count() > 0 and same(after_three, insight_ops.movie_insights_from_log(whole, three))


def test_a_cycle_without_new_rows_admits_passed_shows(spark, odd, scratch):
    feed, log = read_table(spark, odd, "booking_changes").limit(0), read_table(spark, odd, "booking_events")
    for day in (30, 31):
        as_of = dt.datetime(2026, 3, day)
        assert same(schedule.run_cycle(feed, log, scratch, as_of), insight_ops.movie_insights_from_log(log, as_of))
