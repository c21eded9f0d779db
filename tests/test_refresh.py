"""Incremental insights refresh equals a full recomputation; the refresh cycle logs its runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.operators import enrich as enrich_ops
from ticketflow.operators import insights as insight_ops
from ticketflow.plans import refresh
from ticketflow.plans.run_log import read_run_log
from ticketflow.sources.sinks import save_table
from ticketflow.sources.tables import read_table, table_path


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "since, last, now",
    [
        (42000, dt.datetime(2026, 3, 30), dt.datetime(2026, 3, 31)),
        (30000, dt.datetime(2026, 3, 20), dt.datetime(2026, 4, 10)),
        (43109, dt.datetime(2026, 3, 31), dt.datetime(2026, 3, 25)),
    ],
)
def test_incremental_equals_full(spark, sf001, scratch, since, last, now):
    log = read_table(spark, sf001, "booking_events")
    before = enrich_ops.valid_only(enrich_ops.enrich_bookings(log.where(F.col("change_seq") <= since), last))
    save_table(insight_ops.day_totals(before), f"{scratch}/prev")
    got = refresh.refresh_insights(
        spark, f"{scratch}/prev", enrich_ops.enrich_stored(log), since, last, now, f"{scratch}/new", f"{scratch}/runs"
    )
    assert _same(got, insight_ops.movie_insights_from_log(log, now))
    runs = read_run_log(spark, f"{scratch}/runs").collect()
    assert [(r["name"], r["batch_id"], r["state"]) for r in runs] == [("refresh_insights", 1, "SUCCEEDED")]


def test_refresh_reads_no_old_rows_again(spark, sf001, scratch):
    log, since, last, now = read_table(spark, sf001, "booking_events"), 42000, dt.datetime(2026, 3, 30), dt.datetime(2026, 3, 31)
    enriched = enrich_ops.enrich_stored(log)
    before = enrich_ops.valid_only(enrich_ops.with_validity(enriched.where(F.col("change_seq") <= since), last))
    save_table(insight_ops.day_totals(before), f"{scratch}/prev")
    # The refresh is given only what it has to add.
    rest = refresh.rows_to_add(enriched, since, last, now)
    assert 0 < rest.count() < enriched.count() / 5
    got = refresh.refresh_insights(spark, f"{scratch}/prev", rest, since, last, now, f"{scratch}/new", f"{scratch}/runs")
    assert _same(got, insight_ops.movie_insights_from_log(log, now))
    assert read_run_log(spark, f"{scratch}/runs").first()["input_rows"] == rest.count()


def test_insights_are_aggregated_by_plain_hashing(spark, sf001):
    gold = insight_ops.movie_insights_from_log(read_table(spark, sf001, "booking_events"), dt.datetime(2026, 3, 31))
    plan = gold._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_refresh_cycle_twice(spark, sf001, scratch):
    log = [table_path(sf001, "booking_events")]
    args = (f"{scratch}/enriched", f"{scratch}/ck", None, f"{scratch}/runs")
    as_of = dt.datetime(2026, 3, 31)
    first = refresh.refresh_cycle(spark, log, args[0], args[1], f"{scratch}/gold1", args[3], as_of)
    second = refresh.refresh_cycle(spark, log, args[0], args[1], f"{scratch}/gold2", args[3], as_of)
    assert _same(first, second)
    expected = insight_ops.movie_insights_from_log(read_table(spark, sf001, "booking_events"), as_of)
    assert _same(first, expected.select(*schemas.INSIGHT_COLUMNS))
    runs = read_run_log(spark, f"{scratch}/runs").orderBy("run_id").collect()
    assert [(r["name"], r["batch_id"]) for r in runs] == [
        ("refresh_enriched", 1),
        ("refresh_insights", 1),
        ("refresh_enriched", 2),
        ("refresh_insights", 2),
    ]
    assert runs[2]["input_rows"] == 0


def test_failed_step_leaves_insights_untouched(spark, scratch):
    with pytest.raises(Exception):
        refresh.refresh_cycle(
            spark, [f"{scratch}/no_such_log"], f"{scratch}/e", f"{scratch}/ck", f"{scratch}/gold", f"{scratch}/runs",
            dt.datetime(2026, 3, 31),
        )
    import os

    assert not os.path.exists(f"{scratch}/gold")
    runs = read_run_log(spark, f"{scratch}/runs").collect()
    assert [(r["name"], r["state"]) for r in runs] == [("refresh_enriched", "FAILED")]


def test_snapshot_to_insights_with_equal_snapshots(spark, sf001, scratch):
    prev = read_table(spark, sf001, "bookings_prev")
    as_of = dt.datetime(2026, 3, 31)
    got = refresh.snapshot_to_insights(
        spark, prev, prev, [table_path(sf001, "booking_events")], f"{scratch}/feed", scratch, as_of
    )
    expected = insight_ops.movie_insights_from_log(read_table(spark, sf001, "booking_events"), as_of)
    assert _same(got, expected.select(*schemas.INSIGHT_COLUMNS))


def test_refresh_cycle_with_date_layout(spark, sf001, scratch):
    as_of = dt.datetime(2026, 3, 31)
    got = refresh.refresh_cycle(
        spark, [table_path(sf001, "booking_events")], f"{scratch}/enriched", f"{scratch}/ck", f"{scratch}/gold",
        f"{scratch}/runs", as_of, partition_by=("booking_date_only",),
    )
    expected = insight_ops.movie_insights_from_log(read_table(spark, sf001, "booking_events"), as_of)
    assert _same(got, expected.select(*schemas.INSIGHT_COLUMNS))
