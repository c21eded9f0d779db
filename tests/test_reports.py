"""Export round trip, approximate counts, filters, lineage and alerts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rows import booking, bookings_df
from ticketflow.operators import reports
from ticketflow.plans import jobs
from ticketflow.plans.lineage import insight_lineage, lineage_totals
from ticketflow.sources.sinks import export_csv, read_csv_export
from ticketflow.sources.tables import read_table


def test_csv_export_round_trip(spark, scratch):
    # Made-up rows with awkward text: quotes, commas, line breaks, spaces, empty and null.
    texts = ['say "hi"', "a,b", "two\nlines", " padded ", "", None]
    rows = [
        booking(f"B{i}", t, "M1", dt.datetime(2026, 3, 2, 10, 0, 0, 123456), t, i + 1, "9.99")
        for i, t in enumerate(texts)
    ]
    df = bookings_df(spark, rows)
    folder = export_csv(df, scratch, dt.datetime(2026, 3, 31, 12, 34, 56))
    assert folder.endswith("movie_bookings_20260331_123456")
    back = read_csv_export(spark, folder, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    header = open(next(p for p in __import__("glob").glob(folder + "/part-*"))).readline().strip()
    assert header == ",".join(df.columns)


def test_approx_counts_within_five_percent(spark, sf001):
    enriched = jobs.enriched_log(spark, sf001)
    for approx, key, base in [
        (jobs.approx_movie_reach(spark, sf001), "movie_id", enriched.where("is_valid_booking")),
        (jobs.approx_daily_customers(spark, sf001), "booking_date_only", enriched.where("booking_date_only IS NOT NULL")),
    ]:
        exact = base.groupBy(key).agg(F.count_distinct("customer_id").alias("exact"))
        joined = approx.join(exact, key, "full_outer").collect()
        assert joined
        for r in joined:
            assert r["exact"] is not None and r["estimated_customers"] is not None
            assert abs(r["estimated_customers"] - r["exact"]) <= 0.05 * r["exact"]


def test_date_filter_end_day(spark):
    rows = [
        booking("B1", "C1", "M1", dt.datetime(2025, 9, 30, 0, 0), "BOOKED", 1, "10.00"),
        booking("B2", "C1", "M1", dt.datetime(2025, 9, 30, 10, 0), "BOOKED", 1, "10.00"),
        booking("B3", "C1", "M1", None, "BOOKED", 1, "10.00"),
    ]
    df = bookings_df(spark, rows)
    kept = reports.filter_date_range(df, dt.date(2025, 9, 1), dt.date(2025, 9, 30))
    assert [r["booking_id"] for r in kept.collect()] == ["B1"]
    whole = reports.filter_date_range(df, dt.date(2025, 9, 1), dt.date(2025, 9, 30), whole_end_day=True)
    assert sorted(r["booking_id"] for r in whole.collect()) == ["B1", "B2"]
    assert reports.filter_date_range(df, None, dt.date(2025, 9, 30)).count() == 3


def test_lineage_sums_back_to_insights(spark, sf001):
    log = read_table(spark, sf001, "booking_events")
    lineage = insight_lineage(log, jobs.REPORT_AS_OF)
    totals = lineage_totals(lineage)
    gold = jobs.movie_insights(spark, sf001, write=False).select(*totals.columns)
    assert totals.exceptAll(gold).count() == 0 and gold.exceptAll(totals).count() == 0


def test_alerts_flag_a_spike(spark):
    # Made-up history: one movie with 2 bookings a day for 20 days, then 40 on one day.
    rows = []
    for day in range(1, 21):
        for i in range(2):
            rows.append(booking(f"B{day}-{i}", "C1", "M1", dt.datetime(2026, 3, day, 18), "BOOKED", 1, "10.00"))
    for i in range(40):
        rows.append(booking(f"S{i}", "C2", "M1", dt.datetime(2026, 3, 21, 18), "CANCELLED", 1, "10.00"))
    df = bookings_df(spark, rows).withColumns(
        {"change_action": F.lit("INSERT"), "is_update": F.lit(False),
         "change_timestamp": F.lit(dt.datetime(2026, 3, 1)), "change_seq": F.lit(1).cast("bigint")}
    )
    from ticketflow.operators.enrich import enrich_bookings
    from ticketflow.plans.alerts import unusual_pattern_alerts

    alerts = unusual_pattern_alerts(enrich_bookings(df, dt.datetime(2026, 4, 1))).collect()
    kinds = {(r["booking_date_only"], r["alert_type"]) for r in alerts}
    assert kinds == {(dt.date(2026, 3, 21), "booking_spike"), (dt.date(2026, 3, 21), "cancellation_spike")}


def test_customer_spend_keeps_null_key_and_refunds(spark):
    df = spark.createDataFrame(
        [(1, 1, Decimal("10.00")), (2, 1, Decimal("-2.50")), (3, None, Decimal("4.00")), (4, 2, None)],
        "rental_key bigint, customer_key bigint, amount decimal(12,2)",
    )
    got = {r["customer_key"]: (r[1], r[2]) for r in reports.customer_spend(df).collect()}
    assert got == {1: (Decimal("7.50"), Decimal("3.750000")), None: (Decimal("4.00"), Decimal("4.000000")), 2: (None, None)}


def test_sketch_path_within_five_percent(spark):
    df = spark.range(0, 60_000).select(
        (F.col("id") % 3).cast("string").alias("g"), (F.col("id") % 20_011).cast("string").alias("c")
    )
    got = {r["g"]: r["estimated_customers"] for r in reports.approx_distinct(df, "g", "c").collect()}
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count_distinct("c").alias("n")).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from support import compare
    from ticketflow.plans.reference_sql import job_sql

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for name in ["movie_insights", "filtered_bookings", "cancel_bookings", "state_at_time", "job_freshness"]:
            assert compare(getattr(jobs, name)(spark, sf001), sf001, job_sql()[name]) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_command_line_lists_every_job():
    from ticketflow.__main__ import available_jobs

    names = set(available_jobs())
    assert {"movie_insights", "audit_trail", "ingest_changes", "refresh_cycle", "customer_spend"} <= names


def test_empty_log_gives_empty_or_zero_results(spark, scratch):
    from ticketflow import schemas
    from ticketflow.operators import changes as change_ops
    from ticketflow.operators.enrich import enrich_bookings, quality_report
    from ticketflow.operators.insights import movie_insights

    log = spark.createDataFrame([], schemas.LOG_SCHEMA)
    silver = enrich_bookings(log, jobs.REPORT_AS_OF)
    assert movie_insights(silver, jobs.REPORT_AS_OF).count() == 0
    km = reports.key_metrics(silver).first()
    assert (km["total_bookings"], km["total_revenue"], km["lost_revenue"]) == (0, Decimal("0.00"), Decimal("0.00"))
    qr = quality_report(log, jobs.REPORT_AS_OF).first()
    assert (qr["total_rows"], qr["valid_rows"], qr["valid_percent"]) == (0, 0, None)
    assert change_ops.current_state(log).count() == 0
    assert change_ops.audit_trail(log).count() == 0
    assert reports.daily_trend(silver).count() == 0


def test_written_tables_are_catalog_tables(spark, sf001):
    first = jobs.customer_spend(spark, sf001)
    assert spark.table("rental_cust_agg").count() == first.count()
    second = jobs.customer_spend(spark, sf001)
    assert spark.table("rental_cust_agg").count() == second.count() == first.count()
    assert first.count() == second.count()


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "M1")], "Total_Bookings bigint, MOVIE_ID string")
    assert reports.lowercase_columns(df).columns == ["total_bookings", "movie_id"]
    labelled = reports.select_labelled(reports.lowercase_columns(df), {"movie_id": "Movie", "total_bookings": "Bookings"})
    assert labelled.columns == ["Movie", "Bookings"] and tuple(labelled.first()) == ("M1", 1)


def test_command_line_writes_a_job_result(spark, sf001, scratch):
    from ticketflow.__main__ import main

    out = f"{scratch}/quality"
    assert main(["quality_report", sf001, "--show", "0", "--output", out]) == 0
    written = spark.read.parquet(out).collect()
    assert len(written) == 1 and written[0]["total_rows"] == jobs.log_table(spark, sf001).count()
