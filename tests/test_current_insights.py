"""Live insights over current bookings equal the batch report, however the log arrives."""

import pytest
import rows

from ticketflow import schemas
from ticketflow.operators import changes
from ticketflow.operators import insights as insight_ops
from ticketflow.plans import jobs, stream_jobs
from ticketflow.streaming import current_insights
from ticketflow.streaming.current_insights import decisive_rows, stream_current_insights
from ticketflow.streaming.snapshots import committed_folders, read_latest


def same(a, b):
    a, b = a.drop("refresh_timestamp"), b.drop("refresh_timestamp")
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_log_in_one_batch(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert same(stream_jobs.stream_insights_current(spark, root), jobs.movie_insights_current(spark, root))


def test_any_split_order_and_restart(spark, odd, scratch):
    log = jobs.log_table(spark, odd)

    def run():
        query = stream_current_insights(spark, f"{scratch}/log", f"{scratch}/t", f"{scratch}/ck", jobs.REPORT_AS_OF, None, 2)
        query.awaitTermination()

    # Later captures arrive first, and some rows twice.
    for where in ("change_seq > 20000", "change_seq <= 25000"):
        log.where(where).repartition(4).write.mode("append").parquet(f"{scratch}/log")
        run()
        seen = changes.current_state(log.where("change_seq > 20000") if where == "change_seq > 20000" else log)
        expected = insight_ops.movie_insights_from_log(seen, jobs.REPORT_AS_OF)
        assert same(read_latest(spark, f"{scratch}/t/insights"), expected)


def test_the_greatest_text_is_the_row_that_decides(spark, odd):
    log = jobs.log_table(spark, odd)
    best = decisive_rows(log, jobs.REPORT_AS_OF).groupBy("booking_id").agg({"decides": "max"}).withColumnRenamed("max(decides)", "decides")
    now = decisive_rows(changes.current_state(log), jobs.REPORT_AS_OF)
    assert now.join(best, ["booking_id", "decides"], "left_anti").count() == 0


def test_deciding_rows_are_gathered_and_kept_in_tables(spark, scratch, monkeypatch):
    monkeypatch.setattr(current_insights, "GATHER_EVERY", 2)
    first, second = rows.seed_rows(), rows.cancelled_seed_rows()
    captures = [
        [(*r, "INSERT", False) for r in first],
        [(*r, *change) for k in (0, 2) for r, change in ((first[k], ("DELETE", True)), (second[k], ("INSERT", True)))],
        [(*first[1], "DELETE", False), (*first[3][:2], "M001", *first[3][3:], "INSERT", True)],
        [(*second[0], "DELETE", False)],
    ]
    parts = [rows.log_rows(c, seq, rows.SEED_AS_OF) for seq, c in enumerate(captures, 1)]
    # The second capture arrives last, after a later one has deleted a booking of it.
    for at in (0, 2, 3, 1):
        spark.createDataFrame(parts[at], schemas.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        query = stream_current_insights(spark, f"{scratch}/log", f"{scratch}/t", f"{scratch}/ck", rows.SEED_AS_OF, None)
        query.awaitTermination()
        # The bookings are kept in tables, not in the memory of the executors.
        assert not query.lastProgress["stateOperators"]
    assert list(committed_folders(spark, f"{scratch}/t/bookings")) == [2]
    log = spark.createDataFrame(sum(parts, []), schemas.LOG_SCHEMA)
    expected = insight_ops.movie_insights_from_log(changes.current_state(log), rows.SEED_AS_OF)
    found = read_latest(spark, f"{scratch}/t/insights")
    assert same(found, expected) and {r["movie_id"] for r in found.collect()} == {"M001", "M003", "M005"}
