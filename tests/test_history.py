"""Booking history, revenue bridge, rebookings and volume alerts on rows built here."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from rows import booking
from ticketflow import schemas
from ticketflow.operators import changes, history, monitoring
from ticketflow.plans import jobs
from ticketflow.plans.booking_history import update_history

DAY = dt.datetime(2026, 3, 1)


def log_of(spark, steps):
    """One INSERT, DELETE or UPDATE row for each (capture, hours, booking row, action)."""
    return spark.createDataFrame([(*row, act, act == "UPDATE", DAY + dt.timedelta(hours=h), s) for s, h, row, act in steps], schemas.LOG_SCHEMA)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_agrees_with_the_states_of_the_log(spark, odd):
    versions, log = jobs.booking_history(spark, odd), jobs.log_table(spark, odd)
    now = changes.current_state(log).select(*schemas.BOOKING_COLUMNS)
    assert same(versions.where("valid_to IS NULL").select(*schemas.BOOKING_COLUMNS), now)
    at = F.lit(dt.datetime(2026, 3, 15, 12)).cast("timestamp_ntz")
    then = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    state = changes.state_at_time(log, dt.datetime(2026, 3, 15, 12)).select(*schemas.BOOKING_COLUMNS)
    assert same(then.select(*schemas.BOOKING_COLUMNS), state)


def test_history_built_in_several_runs(spark, odd, scratch):
    log = jobs.log_table(spark, odd)
    for last in (9000, 9000, 30000):
        update_history(spark, log.where(F.col("change_seq") <= last), f"{scratch}/history")
    assert same(update_history(spark, log, f"{scratch}/history"), jobs.booking_history(spark, odd))


def test_a_later_run_reads_only_new_rows_and_versions_that_hold(spark, scratch):
    one, two = (booking(b, "C1", "M1", DAY, "BOOKED", 1, "10.00") for b in ("B1", "B2"))
    first = log_of(spark, [(1, 1, one, "INSERT"), (1, 1, two, "INSERT"), (2, 2, two, "DELETE")])
    update_history(spark, first, f"{scratch}/history")
    # The second run is not given the old captures at all.
    found = update_history(spark, log_of(spark, [(3, 3, one, "UPDATE"), (4, 4, two, "INSERT")]), f"{scratch}/history")
    hours = lambda t: None if t is None else (t - DAY).seconds // 3600
    assert sorted((r.booking_id, r.change_seq, hours(r.valid_from), hours(r.valid_to)) for r in found.collect()) == [
        ("B1", 1, 1, 3), ("B1", 3, 3, None), ("B2", 1, 1, 2), ("B2", 4, 4, None),
    ]


def test_bridge_of_a_booking_that_is_deleted_and_returns(spark):
    def row(status, count):
        return booking("B1", "C1", "M1", DAY, status, count, "10.00")

    steps = [
        (1, 1, row("BOOKED", 2), "INSERT"),
        (2, 2, row("BOOKED", 5), "UPDATE"),
        (3, 25, row("BOOKED", 5), "DELETE"),
        (4, 49, row("BOOKED", 3), "INSERT"),
        (5, 50, row("CANCELLED", 3), "UPDATE"),
        (5, 50, row("CANCELLED", 3), "UPDATE"),
    ]
    found = [tuple(map(int, r[1:])) for r in history.revenue_bridge(log_of(spark, steps)).orderBy("change_date").collect()]
    assert found == [(0, 20, 0, 30, 0, 50), (50, 0, 0, 0, -50, 0), (0, 30, -30, 0, 0, 0)]


def test_bridge_closes_at_the_current_revenue(spark, sf001, odd):
    for folder in (sf001, odd):
        last = jobs.revenue_bridge(spark, folder).orderBy(F.desc("change_date")).first()
        assert last["closing_revenue"] == jobs.key_metrics_current(spark, folder).first()["active_revenue"]
        assert isinstance(last["closing_revenue"], Decimal)


def test_rebooking_skips_the_booking_itself_and_earlier_ones(spark):
    at = [DAY + dt.timedelta(hours=h) for h in range(80)]

    def row(name, status, created, updated, customer="C1"):
        return booking(name, customer, "M1", DAY, status, 1, "10.00", created, updated)

    steps = [
        (1, 1, row("B1", "BOOKED", at[6], at[6]), "INSERT"),  # created after its own cancellation
        (2, 2, row("B1", "CANCELLED", at[6], at[5]), "UPDATE"),
        (1, 1, row("B2", "BOOKED", at[5], at[5]), "INSERT"),  # at the same time, not after
        (3, 3, row("B4", "BOOKED", at[70], at[70]), "INSERT"),
        (3, 3, row("B3", "BOOKED", at[70], at[70]), "INSERT"),
        (4, 4, row("B3", "CANCELLED", at[70], at[71]), "UPDATE"),
        (4, 4, row("B5", "BOOKED", at[7], at[7], "C2"), "INSERT"),
        (5, 5, row("B5", "CANCELLED", at[7], None, "C2"), "UPDATE"),
    ]
    versions = history.booking_versions(history.capture_states(log_of(spark, steps)))
    found = {r["booking_id"]: r["rebooking_id"] for r in history.rebooking_after_cancellation(versions).collect()}
    assert found == {"B1": "B3", "B3": None, "B5": None}


def test_rebookings_agree_with_a_search_of_all_bookings(spark):
    # Made-up bookings of few customers, with missing and unordered times and repeated log rows.
    draw = random.Random(5)
    time = lambda: draw.choice([None, *[DAY + dt.timedelta(hours=6 * h) for h in range(16)]])
    steps, offers, wanted = [], [], {}
    for n in range(120):
        name, customer, created, cancelled = f"B{n:03d}", draw.choice(["C1", "C1", "C2", "C3", None]), time(), time()
        steps.append((1, 1, booking(name, customer, "M1", DAY, "BOOKED", 1, "10.00", created, created), "INSERT"))
        offers.append((created, name, customer))
        if n % 2:
            steps += [(2, 2, booking(name, customer, "M1", DAY, "CANCELLED", 1, "10.00", created, cancelled), "UPDATE")] * draw.choice([1, 2])
            if customer:
                wanted[name] = (customer, cancelled)
    want = {
        name: min(((at, b) for at, b, c in offers if at and cancelled and at > cancelled and c == customer and b != name), default=(None, None))
        for name, (customer, cancelled) in wanted.items()
    }
    versions = history.booking_versions(history.capture_states(log_of(spark, steps)))
    found = history.rebooking_after_cancellation(versions).collect()
    assert len(found) == len(want)
    assert {r["booking_id"]: (r["rebooked_at"], r["rebooking_id"]) for r in found} == want


def test_rebookings_read_the_log_only_for_events_and_days(spark, sf001):
    plan = jobs.rebooking_after_cancellation(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Once for the events and once for the summary of their days; both share their shuffles when run.
    assert plan.count("FileScan") == 2


def test_exactly_three_spreads_are_no_alert(spark):
    row = booking("B1", "C1", "M1", DAY, "BOOKED", 1, "10.00")
    steps = [(seq, 1, row, "INSERT") for seq, n in enumerate((51, 26, 54, 35, 76), 1) for _ in range(n)]
    found = monitoring.capture_volume_alerts(log_of(spark, steps))
    assert 5 not in {r["change_seq"] for r in found.collect()}
