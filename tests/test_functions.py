"""Boundary rows of the categories, revenues, validity flag and formats."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rows import SEED_AS_OF, booking, bookings_df
from ticketflow.functions import format_money, percent_of, safe_ratio
from ticketflow.operators.enrich import enrich_bookings


def _enrich_one(spark, row, as_of=SEED_AS_OF):
    log = bookings_df(spark, [row]).withColumns(
        {
            "change_action": F.lit("INSERT"),
            "is_update": F.lit(False),
            "change_timestamp": F.lit(SEED_AS_OF),
            "change_seq": F.lit(1).cast("bigint"),
        }
    )
    return enrich_bookings(log, as_of).collect()


BASE = dict(bid="B001", cid="C001", mid="M001", when=dt.datetime(2025, 9, 3, 10), status="BOOKED", count=2, price="15.00")


def _row(**change):
    args = {**BASE, **change}
    return booking(args["bid"], args["cid"], args["mid"], args["when"], args["status"], args["count"], args["price"])


def test_size_categories(spark):
    expect = {1: "SINGLE", 2: "GROUP", 4: "GROUP", 5: "LARGE_GROUP"}
    for count, label in expect.items():
        assert _enrich_one(spark, _row(count=count))[0]["booking_size_category"] == label


def test_price_categories(spark):
    expect = {"9.99": "BUDGET", "10.00": "STANDARD", "20.00": "STANDARD", "20.01": "PREMIUM"}
    for price, label in expect.items():
        assert _enrich_one(spark, _row(price=price))[0]["price_category"] == label


def test_malformed_rows_are_dropped(spark):
    for change in [dict(count=0), dict(count=-1), dict(count=None), dict(price="0.00"), dict(price="-1.00"),
                   dict(price=None), dict(bid=None), dict(cid=None), dict(mid=None)]:
        assert _enrich_one(spark, _row(**change)) == []


def test_unknown_status_counts_in_gross_only(spark):
    for status in ["PENDING", "booked", "Booked ", "", None]:
        r = _enrich_one(spark, _row(status=status))[0]
        assert r["booking_status_category"] == "UNKNOWN"
        assert r["active_revenue"] == Decimal("0.00") and r["lost_revenue"] == Decimal("0.00")


def test_revenue_split(spark):
    r = _enrich_one(spark, _row(status="BOOKED"))[0]
    assert (r["active_revenue"], r["lost_revenue"]) == (Decimal("30.00"), Decimal("0.00"))
    r = _enrich_one(spark, _row(status="CANCELLED"))[0]
    assert (r["active_revenue"], r["lost_revenue"]) == (Decimal("0.00"), Decimal("30.00"))


def test_validity_against_clock(spark):
    assert _enrich_one(spark, _row(when=SEED_AS_OF))[0]["is_valid_booking"] is True
    late = SEED_AS_OF + dt.timedelta(seconds=1)
    assert _enrich_one(spark, _row(when=late))[0]["is_valid_booking"] is False
    r = _enrich_one(spark, _row(when=None))[0]
    assert r["is_valid_booking"] is True
    assert (r["booking_date_only"], r["booking_hour"], r["day_of_week"]) == (None, None, None)


def test_time_parts(spark):
    r = _enrich_one(spark, _row(when=dt.datetime(2025, 9, 3, 10, 25)))[0]
    assert (r["booking_date_only"], r["booking_hour"], r["day_of_week"]) == (dt.date(2025, 9, 3), 10, 3)
    r = _enrich_one(spark, _row(when=dt.datetime(2025, 9, 7, 23, 59)))[0]
    assert (r["booking_hour"], r["day_of_week"]) == (23, 0)


def test_rounding_stays_decimal(spark):
    df = spark.createDataFrame([(Decimal("0.15"), 6, 1, 3, 2, 3)], "t decimal(20,2), n bigint, a bigint, b bigint, c bigint, d bigint")
    r = df.select(
        safe_ratio("t", "n").alias("avg"),
        percent_of("a", "b").alias("third"),
        percent_of("c", "d").alias("two_thirds"),
        safe_ratio("t", F.lit(0)).alias("none"),
    ).first()
    assert r["avg"] == Decimal("0.03")
    assert r["third"] == Decimal("33.33")
    assert r["two_thirds"] == Decimal("66.67")
    assert r["none"] is None


def test_money_text(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.5"),), (Decimal("0"),), (Decimal("1234567.891"),), (Decimal("-12.5"),), (None,)],
        "m decimal(20,3)",
    )
    got = [r[0] for r in df.select(format_money("m")).collect()]
    assert got == ["$1,234.50", "$0.00", "$1,234,567.89", "$-12.50", None]


def test_total_overflow_is_an_error(spark):
    import pytest

    from ticketflow.sources.mutations import computed_total

    df = spark.createDataFrame([(2, Decimal("99999999.99"))], "ticket_count bigint, ticket_price decimal(10,2)")
    with pytest.raises(Exception):
        computed_total(df).collect()
    ok = spark.createDataFrame([(3, Decimal("12.50")), (None, Decimal("1.00"))], "ticket_count bigint, ticket_price decimal(10,2)")
    assert [r["total_amount"] for r in computed_total(ok).collect()] == [Decimal("37.50"), None]


def test_null_status_counts_in_headline_figures_only(spark):
    from ticketflow.operators import reports

    rows = [_row(bid="B1", status=None), _row(bid="B2", status="BOOKED"), _row(bid="B3", status="booked")]
    log = bookings_df(spark, rows).withColumns(
        {
            "change_action": F.lit("INSERT"),
            "is_update": F.lit(False),
            "change_timestamp": F.lit(SEED_AS_OF),
            "change_seq": F.lit(1).cast("bigint"),
        }
    )
    silver = enrich_bookings(log, SEED_AS_OF)
    km = reports.key_metrics(silver).first()
    assert (km["total_bookings"], km["total_revenue"], km["active_revenue"]) == (3, Decimal("90.00"), Decimal("30.00"))
    by_status = {r["status"]: r["total_amount"] for r in reports.revenue_by_status(silver).collect()}
    assert by_status == {"BOOKED": Decimal("30.00"), "booked": Decimal("30.00")}
    shares = [(r["status"], r["bookings"], r["share_percent"]) for r in reports.status_distribution(silver).collect()]
    assert shares == [("BOOKED", 1, Decimal("50.00")), ("booked", 1, Decimal("50.00"))]
