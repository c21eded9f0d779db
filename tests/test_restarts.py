"""Jobs that are run again: after a crash, with a wrong path, or with the same arguments."""

import pytest
from pyspark.errors import AnalysisException

from ticketflow.plans import refresh
from ticketflow.plans.jobs import REPORT_AS_OF
from ticketflow.sources.tables import read_table, table_path
from ticketflow.streaming.ingest import kept_start, last_logged_capture, read_log


def test_an_empty_start_marker_is_written_again(spark, scratch):
    spark.createDataFrame([], "after_seq BIGINT").write.parquet(f"{scratch}/stream_start")
    assert kept_start(spark, f"{scratch}/stream", lambda: 7) == 7
    assert kept_start(spark, f"{scratch}/stream", lambda: 99) == 7


def test_a_mistyped_log_path_is_an_error(spark, sf001, scratch):
    with pytest.raises(AnalysisException):
        last_logged_capture(spark, [f"{scratch}/no_such_log"])
    with pytest.raises(AnalysisException):
        read_log(spark, [table_path(sf001, "booking_events"), f"{scratch}/no_such_log"])


def test_snapshot_to_insights_runs_twice_with_the_same_arguments(spark, sf001, scratch):
    before, after = (read_table(spark, sf001, name) for name in ("bookings_prev", "bookings_next"))
    logs = [table_path(sf001, "booking_events")]
    first = last_logged_capture(spark, logs)

    def run():
        return refresh.snapshot_to_insights(spark, before, after, logs, f"{scratch}/feed", f"{scratch}/run", REPORT_AS_OF)

    once = run().agg({"total_bookings": "sum"}).first()[0]
    assert last_logged_capture(spark, [f"{scratch}/run/log"]) == first + 1
    twice = run().agg({"total_bookings": "sum"}).first()[0]
    assert last_logged_capture(spark, [f"{scratch}/run/log"]) == first + 2
    assert twice > once
