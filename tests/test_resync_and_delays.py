"""Correcting a log that lost captures, delays until the insights, movies booked together."""

import datetime as dt

from pyspark.sql import functions as F

from rows import booking, bookings_df
from ticketflow import schemas
from ticketflow.operators import changes, monitoring, reports
from ticketflow.plans import jobs
from ticketflow.plans.refresh import finished_input_rows
from ticketflow.sources.tables import read_stream, read_table

DAY = dt.datetime(2026, 3, 1)


def log_of(spark, steps):
    rows = [(*row, action, False, at, seq) for seq, at, row, action in steps]
    return spark.createDataFrame(rows, schemas.LOG_SCHEMA)


def test_a_corrected_log_agrees_with_the_source_and_stays_so(spark, odd):
    log, source = jobs.log_table(spark, odd), read_table(spark, odd, "bookings_next")
    both = log.unionByName(jobs.resync_change_log(spark, odd))
    state = changes.current_state(both).select(*schemas.BOOKING_COLUMNS)
    assert changes.correcting_changes(both, source).count() == 0
    keys = source.where("booking_id IS NOT NULL").select("booking_id").distinct()
    assert state.count() == keys.count()
    assert state.exceptAll(source.distinct()).count() == 0


def test_corrections_of_an_empty_log_and_an_empty_source(spark):
    old, new = (booking("B1", "C1", None, DAY, "BOOKED", n, "10.00", updated=t) for n, t in ((1, None), (2, DAY)))
    source, nothing = bookings_df(spark, [old, new, new]), bookings_df(spark, [])
    log = log_of(spark, [(1, DAY, new, "INSERT")])
    found = changes.correcting_changes(log.limit(0), source).collect()
    assert [(r.ticket_count, r.change_action, r.is_update) for r in found] == [(2, "INSERT", False)]
    assert [r.change_action for r in changes.correcting_changes(log, nothing).collect()] == ["DELETE"]
    assert changes.correcting_changes(log, source).count() == 0


def test_delay_until_the_first_refresh_that_is_not_before(spark):
    def changed(name, minutes):
        return booking(name, "C1", "M1", DAY, "BOOKED", 1, "10.00", updated=DAY + dt.timedelta(minutes=minutes))

    minute = lambda n: DAY + dt.timedelta(minutes=n)
    log = log_of(spark, [
        (1, minute(2), changed("B1", 1), "INSERT"),  # refreshed at the very time of its append
        (1, minute(2), changed("B1", 1), "INSERT"),
        (2, minute(10), changed("B2", 9), "UPDATE"),  # only on a later day
        (3, minute(9000), changed("B3", 9), "INSERT"),  # never
        (4, minute(10), changed("B4", 9), "DELETE"),
    ])
    runs = [("refresh_insights", "SUCCEEDED", 2), ("refresh_insights", "FAILED", 11), ("ingest_changes", "SUCCEEDED", 11),
            ("refresh_insights", "SUCCEEDED", 4329), ("refresh_insights", "SUCCEEDED", 4329)]
    run_log = spark.createDataFrame([(n, s, minute(m)) for n, s, m in runs], "name string, state string, refresh_start_time timestamp_ntz")
    found = monitoring.change_to_insights_delay(log, run_log).collect()
    assert [tuple(r)[1:5] for r in found] == [(3, 1, 4320 * 60.0, (4320 * 60 + 60) / 2)]
    assert float(found[0]["on_time_percent"]) == 33.33
    assert monitoring.change_to_insights_delay(log, run_log.limit(0)).first()["not_refreshed"] == 3


def test_movies_booked_together_count_customers_once(spark):
    chosen = {"C1": "ABA", "C2": "AB", "C3": "A", "C4": "BC"}
    rows = [(c, m) for c, movies in chosen.items() for m in movies]
    found = reports.movies_booked_together(spark.createDataFrame(rows, "customer_id string, movie_id string"))
    assert sorted(map(tuple, found.collect())) == [("A", "B", 2, 3, 3, 2 * 4 / 9), ("B", "C", 1, 3, 1, 4 / 3)]


def test_rows_read_by_a_stream_of_many_batches(spark, scratch):
    spark.range(0, 130, 1, 130).write.parquet(f"{scratch}/in")
    stream = read_stream(spark, f"{scratch}/in", spark.range(1).schema, max_files_per_trigger=1)
    query = stream.where(F.col("id") >= 0).writeStream.format("noop").option("checkpointLocation", f"{scratch}/at")
    assert finished_input_rows(query.trigger(availableNow=True).start()) == 130
