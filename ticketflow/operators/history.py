"""What happened to each booking over time: versions, revenue moves and rebookings.

All reports here start from :func:`capture_states`, the state that each capture left a
booking in. It is one aggregation per booking and capture, so repeated log rows count once
and a capture with many rows of one booking is merged before the shuffle. A booking's
captures then meet in one task; there is at most one a minute, whatever the volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.functions import active_revenue
from ticketflow.operators.changes import drop_old_images, latest_order
from ticketflow.operators.enrich import well_formed

VERSION_COLUMNS = [*schemas.BOOKING_COLUMNS, "change_seq", "valid_from", "valid_to"]


def capture_states(log: DataFrame) -> DataFrame:
    """Per booking and capture: the booking's row after it, ``is_present`` and ``valid_from``.

    A capture whose rows of a booking are all deletions leaves it absent; otherwise the row
    that decides the current state decides here too. ``valid_from`` is the capture's
    earliest append time for the booking.
    """
    rows = drop_old_images(log.where(F.col("booking_id").isNotNull()))
    # The log's other columns could only decide between rows of equal bookings.
    columns = [c for c in schemas.BOOKING_COLUMNS if c != "booking_id"]
    states = rows.groupBy("booking_id", "change_seq").agg(
        F.max(latest_order(columns)).alias("_m"), F.min("change_timestamp").alias("valid_from")
    )
    booking = [F.col(f"_m._row.{c}").alias(c) for c in columns]
    return states.select("booking_id", *booking, "change_seq", "valid_from", F.col("_m._live").alias("is_present"))


def _in_order() -> Window:
    return Window.partitionBy("booking_id").orderBy("change_seq")


def booking_versions(states: DataFrame) -> DataFrame:
    """The versions of every booking with their validity periods.

    A version holds from its capture until the booking's next one, which replaces or
    deletes it; ``valid_to`` is null while there is none.
    """
    ended = states.withColumn("valid_to", F.lead("valid_from").over(_in_order()))
    return ended.where("is_present").select(*VERSION_COLUMNS)


def _money(column: Column | str) -> Column:
    return F.coalesce(column if isinstance(column, Column) else F.col(column), F.lit(0)).cast("decimal(20,2)")


def revenue_bridge(log: DataFrame) -> DataFrame:
    """Per day of the log: active revenue before, what moved it, and after.

    Every booking counts once, with its latest state. A move is booked on the day of its
    capture as a deletion, a new booking (a return after a deletion included), a
    cancellation or another change; losses are negative.
    """
    value = F.when(F.col("is_present") & well_formed(), active_revenue("status", "total_amount"))
    steps = capture_states(log).withColumn("_value", _money(value))
    moves = steps.select(
        F.to_date("valid_from").alias("change_date"),
        (F.col("_value") - _money(F.lag("_value").over(_in_order()))).alias("_move"),
        F.when(~F.col("is_present"), "deleted_revenue")
        .when(~F.coalesce(F.lag("is_present").over(_in_order()), F.lit(False)), "new_revenue")
        .when(F.col("status") == "CANCELLED", "cancelled_revenue")
        .otherwise("changed_revenue")
        .alias("_kind"),
    )
    kinds = ["new_revenue", "cancelled_revenue", "changed_revenue", "deleted_revenue"]
    days = moves.groupBy("change_date").agg(
        *[_money(F.sum(F.when(F.col("_kind") == kind, F.col("_move")))).alias(kind) for kind in kinds]
    )
    # One row per day from here on.
    closing = _money(F.sum(sum(map(F.col, kinds))).over(Window.orderBy("change_date"))).alias("closing_revenue")
    balances = days.select("change_date", *kinds, closing)
    opening = _money(F.lag("closing_revenue").over(Window.orderBy("change_date"))).alias("opening_revenue")
    return balances.select("change_date", opening, *kinds, "closing_revenue")


def with_next_offer(events: DataFrame) -> DataFrame:
    """The events that ask for an offer, each with ``next``, the same customer's first one after it.

    An event has a time ``at`` and either an ``offer`` or ``asked``, structs that name their
    ``booking_id``. A booking makes one offer at most and is not offered to itself, so the two
    offers after an event always hold the answer. Events are put in order within each day; what
    follows on later days comes from one row per customer and day. So a customer with very many
    events is spread over many tasks.
    """
    # Offers come before other events of the same time.
    today = "IGNORE NULLS OVER (PARTITION BY customer_id, _day ORDER BY at, offer IS NULL, offer)"
    dated = events.withColumn("_day", F.to_date("at")).withColumns(
        {"_one": F.expr(f"lead(offer, 1) {today}"), "_two": F.expr(f"lead(offer, 2) {today}")}
    )
    first_two = F.struct(F.col("offer").alias("one"), F.col("_one").alias("two"))
    days = dated.groupBy("customer_id", "_day").agg(
        F.min(F.when(F.col("offer").isNotNull(), first_two)).alias("_first"), F.max(F.col("asked").isNotNull()).alias("_asks")
    )
    after = "IGNORE NULLS OVER (PARTITION BY customer_id ORDER BY _day)"
    later = days.select(
        "customer_id", "_day", "_asks", F.expr(f"lead(_first, 1) {after}").alias("_later"), F.expr(f"lead(_first, 2) {after}").alias("_last")
    ).where("_asks")
    both = dated.where(F.col("asked").isNotNull()).join(later, ["customer_id", "_day"], "left")
    in_order = [F.col(c) for c in ("_one", "_two", "_later.one", "_later.two", "_last.one")]
    others = [F.when(offer["booking_id"] != F.col("asked.booking_id"), offer) for offer in in_order]
    return both.select(*events.columns, F.coalesce(*others).alias("next"))


def rebooking_after_cancellation(versions: DataFrame) -> DataFrame:
    """For every cancellation, the same customer's next new booking, if any.

    A cancellation is a version with status ``CANCELLED`` after one with another status. The
    next booking is another one, of any movie, that started as ``BOOKED`` and was created
    after the cancellation; of equal times the smallest id is taken.
    """
    steps = versions.withColumn("_before", F.lag(F.struct("status")).over(_in_order())).where(F.col("customer_id").isNotNull())
    changed = F.col("_before").isNotNull() & ~F.col("_before.status").eqNullSafe("CANCELLED")
    cancelled = changed & (F.col("status") == "CANCELLED")
    booked = F.col("_before").isNull() & (F.col("status") == "BOOKED") & F.col("created_at").isNotNull()

    asked = F.struct(
        "booking_id", "change_seq", "customer_id", "movie_id", F.col("updated_at").alias("cancelled_at"), F.col("total_amount").alias("cancelled_amount")
    )
    # No version is both, so one pass over the versions gives all events.
    events = steps.where(booked | cancelled).select(
        "customer_id",
        F.when(booked, F.col("created_at")).otherwise(F.col("updated_at")).alias("at"),
        F.when(booked, F.struct("created_at", "booking_id", "movie_id", "total_amount")).alias("offer"),
        F.when(cancelled, asked).alias("asked"),
    )
    names = {"booking_id": "rebooking_id", "movie_id": "rebooked_movie_id", "created_at": "rebooked_at", "total_amount": "rebooked_amount"}
    return with_next_offer(events).select("asked.*", *[F.col(f"next.{c}").alias(name) for c, name in names.items()])
