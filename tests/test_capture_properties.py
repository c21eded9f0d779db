"""Laws of snapshot capture, log replay and capture merging, on generated snapshots."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import booking, bookings_df
from ticketflow import schemas
from ticketflow.operators import changes as change_ops
from ticketflow.streaming.upsert import apply_captures

# Made-up bookings drawn from a tiny domain so that keys repeat, collide and go null.
KEYS = st.sampled_from(["B1", "B2", "B3", None])
ROW = st.builds(
    lambda k, s, n: booking(k, "C1", "M1", dt.datetime(2026, 3, 2, 10), s, n, "10.00"),
    KEYS,
    st.sampled_from(["BOOKED", "CANCELLED", None]),
    st.sampled_from([1, 2]),
)
SNAPSHOT = st.lists(ROW, max_size=6)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def _apply(before_rows, change_rows):
    bag = _bag(before_rows)
    for r in change_rows:
        row = tuple(r[:10])
        if r["change_action"] == "DELETE":
            assert bag[row] > 0
            bag[row] -= 1
        else:
            bag[row] += 1
    return +bag


@SETTINGS
@given(SNAPSHOT, SNAPSHOT)
def test_capture_replays_to_after(spark, before, after):
    b, a = bookings_df(spark, before), bookings_df(spark, after)
    out = change_ops.capture_changes(b, a).collect()
    assert _apply(before, out) == _bag(after)
    updates = [r for r in out if r["is_update"]]
    for key in {r["booking_id"] for r in updates}:
        assert sum(1 for r in before if r[0] == key) == 1
        assert sum(1 for r in after if r[0] == key) == 1
    single = change_ops.capture_changes(b, a, encoding="single").collect()
    old_images = sum(1 for r in out if r["is_update"] and r["change_action"] == "DELETE")
    assert len(single) == len(out) - old_images


@SETTINGS
@given(SNAPSHOT)
def test_equal_snapshots_give_nothing(spark, rows):
    df = bookings_df(spark, rows)
    assert change_ops.capture_changes(df, df).count() == 0


@SETTINGS
@given(SNAPSHOT, SNAPSHOT, SNAPSHOT)
def test_merging_captures_gives_last_snapshot(spark, s0, s1, s2):
    b0, b1, b2 = (bookings_df(spark, s) for s in (s0, s1, s2))
    c1 = change_ops.capture_changes(b0, b1).withColumn("change_seq", F.lit(1).cast("bigint"))
    c2 = change_ops.capture_changes(b1, b2, encoding="single").withColumn("change_seq", F.lit(2).cast("bigint"))
    merged = apply_captures(b0, c1.unionByName(c2))
    assert _bag(merged.collect()) == _bag(s2)


@SETTINGS
@given(SNAPSHOT, SNAPSHOT)
def test_replay_of_log_rebuilds_unique_bookings(spark, s1, s2):
    empty = bookings_df(spark, [])
    b1, b2 = bookings_df(spark, s1), bookings_df(spark, s2)
    log = None
    for seq, cap in enumerate([change_ops.capture_changes(empty, b1), change_ops.capture_changes(b1, b2)], 1):
        stamped = cap.withColumns(
            {"change_timestamp": F.lit(dt.datetime(2026, 3, 2, 10, seq)), "change_seq": F.lit(seq).cast("bigint")}
        ).select(*schemas.LOG_COLUMNS)
        log = stamped if log is None else log.unionByName(stamped)
    state = {r["booking_id"]: tuple(r[:10]) for r in change_ops.current_state(log).collect()}
    # The rebuild decides by a booking's last capture, so it equals the snapshot for
    # bookings that never had two rows at once; a deleted copy of a repeated booking
    # leaves only a DELETE in the last capture.
    once = Counter(r[0] for r in s2)
    ever_repeated = {k for k, n in Counter(r[0] for r in s1).items() if n > 1}
    for r in s2:
        if r[0] is not None and once[r[0]] == 1 and r[0] not in ever_repeated:
            assert state[r[0]] == tuple(r)


def test_repeat_rows_handles_many_copies(spark):
    df = spark.createDataFrame([("a", 10_000), ("b", 0), ("c", 1)], "k string, n bigint")
    out = change_ops.repeat_rows(df, "n").groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in out} == {"a": 10_000, "c": 1}


def test_update_replaces_every_row_of_its_booking(spark):
    row = booking("B1", "C1", "M1", dt.datetime(2026, 3, 2, 10), "BOOKED", 1, "10.00")
    table = bookings_df(spark, [row, row])
    new = booking("B1", "C1", "M1", dt.datetime(2026, 3, 2, 10), "CANCELLED", 1, "10.00")
    changes = spark.createDataFrame([new + ("UPDATE", True, 5)], schemas.FEED_SCHEMA)
    assert [tuple(r) for r in apply_captures(table, changes).collect()] == [new]
    assert Decimal("10.00") == apply_captures(table, changes).first()["total_amount"]


def test_numbering_splits_a_hot_key(spark):
    from pyspark.sql import Window

    # Made-up history: one booking holds 30,000 of 32,000 rows.
    df = spark.range(0, 32_000).select(
        F.when(F.col("id") < 30_000, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 500).cast("string"))).alias("k"),
        (F.col("id") % 977).alias("seq"),
        F.col("id").alias("tie"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise((F.col("id") % 3).cast("string")).alias("status"),
    )
    w = Window.partitionBy("k").orderBy("seq", "tie")
    want = df.select("k", "seq", "tie", F.row_number().over(w).alias("v"), F.lag("status").over(w).alias("p"))
    for size in (7, 100, 5000):
        got = change_ops.number_in_order(df, "k", ["seq", "tie"], "status", F.floor(F.col("seq") / size))
        both = got.join(want, ["k", "seq", "tie"])
        assert both.count() == 32_000
        assert both.where((F.col("_version") != F.col("v")) | ~F.col("_previous").eqNullSafe(F.col("p"))).count() == 0


def test_numbering_of_rows_without_a_key_or_block(spark):
    from pyspark.sql import Window

    # Made-up rows: a third has no key, a fifth no number to order by.
    df = spark.range(0, 600).select(
        F.when(F.col("id") % 3 > 0, (F.col("id") % 7).cast("string")).alias("k"),
        F.when(F.col("id") % 5 > 0, F.col("id") % 97).alias("seq"),
        F.col("id").alias("tie"),
        F.when(F.col("id") % 4 > 0, F.col("id").cast("string")).alias("status"),
    )
    w = Window.partitionBy("k").orderBy("seq", "tie")
    want = df.withColumns({"_version": F.row_number().over(w).cast("bigint"), "_previous": F.lag("status").over(w)})
    got = change_ops.number_in_order(df, "k", ["seq", "tie"], "status", F.floor(F.col("seq") / 10))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def shuffles(df):
    """Shuffles in the plan of ``df`` when no join side is small enough to be broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = df.sparkSession.conf.get(setting)
    df.sparkSession.conf.set(setting, "-1")
    try:
        return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        df.sparkSession.conf.set(setting, before)


def test_numbered_rows_stay_in_their_partitions(spark):
    df = spark.range(0, 100).select((F.col("id") % 7).cast("string").alias("k"), F.col("id").alias("seq"), F.lit("BOOKED").alias("status"))
    # The rows, once for each side of the join, the ends of the blocks by key, and what later blocks get.
    assert shuffles(change_ops.number_in_order(df, "k", ["seq"], "status", F.floor(F.col("seq") / 10))) == 4


def test_repeated_log_rows_count_once_without_a_shuffle_of_their_own(spark):
    from pyspark.sql import Window

    # Made-up history over several blocks, with missing values; many rows are repeated, also at the ends of blocks.
    day = dt.datetime(2026, 3, 2, 10)
    rows = [
        booking(f"B{n % 3}", None if n % 4 else "C1", "M1", day, [None, "BOOKED", "CANCELLED"][n % 5 % 3], 1, "10.00", day, None if n % 2 else day)
        + ("UPDATE", True, day, n // 6)
        for n in range(90)
    ]
    log = spark.createDataFrame(rows + rows[::2] + rows[-9:] * 2, schemas.LOG_SCHEMA)
    rest = [c for c in log.columns if c not in ("booking_id", "change_seq", "updated_at", "change_action")]
    w = Window.partitionBy("booking_id").orderBy("change_seq", "updated_at", "change_action", *rest)
    want = log.distinct().withColumns({"_version": F.row_number().over(w).cast("bigint"), "_previous": F.lag("status").over(w)})
    for captures in (1, 4, 1440):
        got = change_ops.versions(log, block_captures=captures)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert shuffles(change_ops.versions(log)) == 4
