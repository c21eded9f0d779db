"""Laws between reports that must hold on any data."""

import datetime as dt

from pyspark.sql import functions as F

from ticketflow.plans import jobs


def test_size_and_price_counts_sum_to_total(spark, odd):
    gold = jobs.movie_insights(spark, odd, write=False)
    bad = gold.where(
        (F.col("single_bookings") + F.col("group_bookings") + F.col("large_group_bookings") != F.col("total_bookings"))
        | (F.col("budget_bookings") + F.col("standard_bookings") + F.col("premium_bookings") != F.col("total_bookings"))
        | (F.col("valid_bookings") != F.col("total_bookings"))
        | (F.col("invalid_bookings") != 0)
    )
    assert bad.count() == 0


def test_each_category_grouping_covers_every_row(spark, odd):
    total = jobs.enrich_bookings(spark, odd).count()
    sums = {r["category_type"]: r["n"] for r in jobs.revenue_by_category(spark, odd).groupBy("category_type").agg(F.sum("bookings").alias("n")).collect()}
    assert sums == {"status": total, "size": total, "price": total}


def test_grid_sums_to_weekday_report(spark, odd):
    grid = jobs.weekday_hour_grid(spark, odd).groupBy("day_of_week").agg(
        F.sum("bookings").alias("bookings"),
        F.sum("active_revenue").cast("decimal(20,2)").alias("active_revenue"),
        F.sum("lost_revenue").cast("decimal(20,2)").alias("lost_revenue"),
    )
    weekday = jobs.bookings_by_weekday(spark, odd)
    assert grid.exceptAll(weekday).count() == 0 and weekday.exceptAll(grid).count() == 0


def test_quarantine_and_enrichment_partition_the_log(spark, odd):
    log = jobs.log_table(spark, odd)
    kept = jobs.enrich_bookings(spark, odd).select(*log.columns)
    rejected = jobs.quarantine_malformed(spark, odd).select(*log.columns)
    both = kept.unionByName(rejected)
    assert both.exceptAll(log).count() == 0 and log.exceptAll(both).count() == 0


def test_future_rows_bridge_two_clocks(spark, odd):
    t1, t2 = jobs.REPORT_AS_OF, dt.datetime(2026, 4, 7)
    before = jobs.movie_insights(spark, odd, as_of=t1, write=False)
    after = jobs.movie_insights(spark, odd, as_of=t2, write=False)
    added = jobs.future_bookings_admitted(spark, odd, t1=t1, t2=t2)
    joined = (
        after.join(before, "movie_id", "left")
        .join(added, "movie_id", "left")
        .select(
            after["movie_id"],
            after["total_bookings"].alias("a"),
            (F.coalesce(before["total_bookings"], F.lit(0)) + F.coalesce(added["newly_valid_rows"], F.lit(0))).alias("b"),
            after["total_gross_revenue"].alias("ga"),
            (F.coalesce(before["total_gross_revenue"], F.lit(0)) + F.coalesce(added["added_gross_revenue"], F.lit(0))).alias("gb"),
        )
    )
    assert joined.where((F.col("a") != F.col("b")) | (F.col("ga") != F.col("gb"))).count() == 0


def test_gaps_do_not_depend_on_the_block_size(spark, sf001):
    from support import compare
    from ticketflow.operators.monitoring import ingest_gaps
    from ticketflow.plans.reference_sql import job_sql

    log = jobs.log_table(spark, sf001)
    sliced = ingest_gaps(log, block_captures=100)
    assert compare(sliced, sf001, job_sql()["ingest_gaps"]) is None


def test_dashboard_panels_match_the_single_reports(spark, sf001):
    shown = {}
    for r in jobs.dashboard_request(spark, sf001).collect():
        shown.setdefault(r["panel"], {}).setdefault(r["position"], {})[r["label"]] = r["value"]

    def texts(df):
        return [tuple(r) for r in df.select([F.col(c).cast("string") for c in df.columns]).collect()]

    def values(panel):
        assert sorted(shown[panel]) == list(range(1, len(shown[panel]) + 1))
        return [tuple(shown[panel][k].values()) for k in sorted(shown[panel])]

    def in_any_order(rows):
        return sorted(rows, key=repr)

    detail = jobs.default_view(spark, sf001)
    assert list(shown["detail"][1]) == detail.columns
    assert in_any_order(values("detail")) == in_any_order(texts(detail))
    assert values("export") == values("detail")
    assert values("key_metrics") == texts(jobs.key_metrics_text(spark, sf001))
    assert values("revenue_by_status") == sorted(texts(jobs.revenue_by_status(spark, sf001)))
    assert values("status_distribution") == texts(jobs.status_distribution(spark, sf001))
    assert values("movie_performance") == texts(jobs.movies_by_revenue(spark, sf001))
    assert values("insights") == texts(jobs.insights_leaderboard(spark, sf001))
    assert in_any_order(values("movie_list")) == in_any_order(texts(jobs.movie_list(spark, sf001)))
    assert shown["insights"][1].keys() >= {"Movie ID", "Cancellation Rate %"}


def test_alerts_equal_a_brute_force_recount(spark, odd):
    import math

    from ticketflow.plans.alerts import CANCEL_JUMP_POINTS, SPIKE_SIGMAS, daily_movie_activity

    enriched = jobs.enriched_log(spark, odd)
    days = daily_movie_activity(enriched).toPandas()
    expected = set()
    for movie, g in days.groupby("movie_id"):
        for k, r in g.iterrows():
            others = g.drop(k)
            if others.empty:
                continue
            mean = others["bookings"].mean()
            if r["bookings"] > mean + SPIKE_SIGMAS * math.sqrt(max(others["bookings"].var(ddof=0), mean + 1)):
                expected.add((movie, r["booking_date_only"], "booking_spike"))
            rate = (others["cancelled"].sum() + 1) / (others["bookings"].sum() + 2)
            jump = max(CANCEL_JUMP_POINTS / 100, SPIKE_SIGMAS * math.sqrt(rate * (1 - rate) / r["bookings"]))
            if r["cancelled"] / r["bookings"] > rate + jump:
                expected.add((movie, r["booking_date_only"], "cancellation_spike"))
    got = {(r["movie_id"], r["booking_date_only"], r["alert_type"]) for r in jobs.unusual_pattern_alerts(spark, odd).collect()}
    assert got == expected


def test_a_movie_with_five_show_dates_can_raise_an_alert(spark):
    from ticketflow.plans.alerts import unusual_pattern_alerts

    # Made-up bookings: four quiet days and one with forty.
    rows = [("M1", dt.date(2026, 3, d), "BOOKED") for d in range(1, 5) for _ in range(2)]
    rows += [("M1", dt.date(2026, 3, 5), "BOOKED")] * 40
    found = unusual_pattern_alerts(spark.createDataFrame(rows, "movie_id string, booking_date_only date, status string"))
    assert [(r["booking_date_only"].day, r["alert_type"]) for r in found.collect()] == [(5, "booking_spike")]


def test_an_edit_of_a_cancelled_booking_is_no_cancellation(spark):
    from rows import booking

    from ticketflow import schemas
    from ticketflow.operators.changes import cancellation_lead_time

    # Made-up history: booked, cancelled, then edited.
    show = dt.datetime(2026, 3, 9, 20)
    states = [("BOOKED", 1, "INSERT", False), ("CANCELLED", 1, "UPDATE", True), ("CANCELLED", 2, "UPDATE", True)]
    log = [
        booking("B1", "C1", "M1", show, status, n, "10.00") + (action, update, dt.datetime(2026, 3, 2, 10, k), k + 1)
        for k, (status, n, action, update) in enumerate(states)
    ]
    found = cancellation_lead_time(spark.createDataFrame(log, schemas.LOG_SCHEMA)).collect()
    assert [(r["movie_id"], r["cancellations"]) for r in found] == [("M1", 1)]
