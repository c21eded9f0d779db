"""The seed scenario under the pair, single and net encodings."""

import datetime as dt
from decimal import Decimal

import pytest

from rows import SEED_AS_OF, bookings_df, cancelled_seed_rows, seed_rows
from ticketflow import schemas
from ticketflow.operators import changes as change_ops
from ticketflow.operators import reports
from ticketflow.operators.enrich import enrich_bookings
from ticketflow.operators.insights import movie_insights

EMPTY = []


def _log(spark, captures):
    """Stack captures (DataFrames of feed rows) into a log, one capture number each."""
    from pyspark.sql import functions as F

    log = None
    for seq, cap in enumerate(captures, start=1):
        stamped = cap.withColumns(
            {
                "change_timestamp": F.lit(dt.datetime(2025, 9, 3, 12, seq)).cast("timestamp_ntz"),
                "change_seq": F.lit(seq).cast("bigint"),
            }
        ).select(*schemas.LOG_COLUMNS)
        log = stamped if log is None else log.unionByName(stamped)
    return log


def _scenario(spark, name):
    empty = bookings_df(spark, EMPTY)
    seed = bookings_df(spark, seed_rows())
    after = bookings_df(spark, cancelled_seed_rows())
    if name == "net":
        return _log(spark, [change_ops.capture_changes(empty, after)])
    encoding = "single" if name == "single" else "pair"
    first = change_ops.capture_changes(empty, seed, encoding=encoding)
    second = change_ops.capture_changes(seed, after, encoding=encoding)
    return _log(spark, [first, second])


EXPECTED = {
    "pair": dict(total=9, revenue="392.00", active="302.00", lost="90.00",
                 m1=(3, "60.00", "30.00", "90.00", 2, 0, 1, "33.33", "66.67", "30.00")),
    "single": dict(total=7, revenue="302.00", active="212.00", lost="90.00",
                   m1=(2, "30.00", "30.00", "60.00", 1, 1, 0, "50.00", "50.00", "30.00")),
    "net": dict(total=5, revenue="212.00", active="122.00", lost="90.00",
                m1=(1, "0.00", "30.00", "30.00", 1, 0, 0, "100.00", "0.00", None)),
}


@pytest.mark.parametrize("name", ["pair", "single", "net"])
def test_seed_scenario(spark, name):
    exp = EXPECTED[name]
    silver = enrich_bookings(_scenario(spark, name), SEED_AS_OF)
    km = reports.key_metrics(silver).first()
    assert km["total_bookings"] == exp["total"]
    assert km["total_revenue"] == Decimal(exp["revenue"])
    assert km["active_revenue"] == Decimal(exp["active"])
    assert km["lost_revenue"] == Decimal(exp["lost"])
    gold = {r["movie_id"]: r for r in movie_insights(silver, SEED_AS_OF).collect()}
    assert set(gold) == {"M001", "M002", "M003", "M004", "M005"}
    m1 = gold["M001"]
    got = (
        m1["total_bookings"], m1["total_active_revenue"], m1["total_lost_revenue"], m1["total_gross_revenue"],
        m1["new_bookings"], m1["status_changes"], m1["deleted_bookings"],
        m1["cancellation_rate_percent"], m1["active_rate_percent"], m1["avg_revenue_per_active_booking"],
    )
    want = tuple(Decimal(v) if isinstance(v, str) else v for v in exp["m1"])
    assert got == want
    m3 = gold["M003"]
    assert m3["total_lost_revenue"] == 2 * m1["total_lost_revenue"]
    for r in gold.values():
        assert (r["booking_days"], r["active_hours"], r["invalid_bookings"]) == (1, 1, 0)
        assert r["data_quality_score"] == Decimal("100.00")


@pytest.mark.parametrize("name", ["pair", "single"])
def test_current_state_gives_net_totals(spark, name):
    current = change_ops.current_state(_scenario(spark, name))
    km = reports.key_metrics(enrich_bookings(current, SEED_AS_OF)).first()
    assert (km["total_bookings"], km["total_revenue"]) == (5, Decimal("212.00"))
    assert km["active_revenue"] == Decimal("122.00")


def test_deleted_after_capture_doubles_active_revenue(spark):
    seed = bookings_df(spark, seed_rows()[:1])
    empty = bookings_df(spark, EMPTY)
    log = _log(spark, [change_ops.capture_changes(empty, seed), change_ops.capture_changes(seed, empty)])
    gold = movie_insights(enrich_bookings(log, SEED_AS_OF), SEED_AS_OF).first()
    assert gold["total_active_revenue"] == Decimal("60.00")
    assert (gold["new_bookings"], gold["deleted_bookings"]) == (1, 1)
    assert change_ops.current_state(log).count() == 0


def test_future_booking_enters_gold_when_clock_passes(spark):
    empty = bookings_df(spark, EMPTY)
    late = [r[:3] + (dt.datetime(2025, 9, 10, 10),) + r[4:] for r in seed_rows()[:1]]
    log = _log(spark, [change_ops.capture_changes(empty, bookings_df(spark, late))])
    assert movie_insights(enrich_bookings(log, SEED_AS_OF), SEED_AS_OF).count() == 0
    later = dt.datetime(2025, 9, 10, 10)
    assert movie_insights(enrich_bookings(log, later), later).count() == 1
