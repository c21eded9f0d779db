"""Declared schemas of the stored tables.

All columns are nullable. Names are lower snake case. Times are ``timestamp_ntz`` and
money is ``decimal(10,2)``, widened to ``decimal(20,2)`` in sums.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_MONEY = DecimalType(10, 2)
_TIME = TimestampNTZType()
_FLAG = BooleanType()


def struct_type(fields: list[tuple[str, DataType]]) -> StructType:
    """A ``StructType`` of nullable columns."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BOOKING_FIELDS: list[tuple[str, DataType]] = [
    ("booking_id", _TEXT),
    ("customer_id", _TEXT),
    ("movie_id", _TEXT),
    ("booking_date", _TIME),
    ("status", _TEXT),
    ("ticket_count", _LONG),
    ("ticket_price", _MONEY),
    ("total_amount", _MONEY),
    ("created_at", _TIME),
    ("updated_at", _TIME),
]
BOOKING_COLUMNS = [name for name, _ in BOOKING_FIELDS]

# The change feed: bookings plus the action, the update flag and the capture number.
FEED_FIELDS = BOOKING_FIELDS + [("change_action", _TEXT), ("is_update", _FLAG), ("change_seq", _LONG)]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]

# The change log (bronze): the feed columns plus the time of the append.
LOG_FIELDS = BOOKING_FIELDS + [
    ("change_action", _TEXT),
    ("is_update", _FLAG),
    ("change_timestamp", _TIME),
    ("change_seq", _LONG),
]
LOG_COLUMNS = [name for name, _ in LOG_FIELDS]

# Columns the enrichment adds; ``is_valid_booking`` depends on the clock and is computed on read.
DERIVED_COLUMNS = [
    "booking_status_category",
    "booking_size_category",
    "price_category",
    "booking_date_only",
    "booking_hour",
    "day_of_week",
    "active_revenue",
    "lost_revenue",
]
ENRICHED_STORED_COLUMNS = LOG_COLUMNS + DERIVED_COLUMNS
ENRICHED_COLUMNS = ENRICHED_STORED_COLUMNS + ["is_valid_booking"]

# Per-movie insights (gold), in output order.
INSIGHT_COLUMNS = [
    "movie_id",
    "total_bookings",
    "valid_bookings",
    "invalid_bookings",
    "total_active_revenue",
    "total_lost_revenue",
    "total_gross_revenue",
    "active_bookings",
    "cancelled_bookings",
    "single_bookings",
    "group_bookings",
    "large_group_bookings",
    "budget_bookings",
    "standard_bookings",
    "premium_bookings",
    "new_bookings",
    "status_changes",
    "deleted_bookings",
    "cancellation_rate_percent",
    "active_rate_percent",
    "avg_revenue_per_active_booking",
    "booking_days",
    "active_hours",
    "data_quality_score",
    "refresh_timestamp",
]

RUN_LOG_FIELDS: list[tuple[str, DataType]] = [
    ("run_id", _LONG),
    ("name", _TEXT),
    ("batch_id", _LONG),
    ("scheduled_time", _TIME),
    ("refresh_start_time", _TIME),
    ("state", _TEXT),
    ("input_rows", _LONG),
    ("error", _TEXT),
]
RUN_LOG_COLUMNS = [name for name, _ in RUN_LOG_FIELDS]

RENTALS_FIELDS: list[tuple[str, DataType]] = [
    ("rental_key", _LONG),
    ("customer_key", _LONG),
    ("amount", DecimalType(12, 2)),
]

BOOKINGS_SCHEMA = struct_type(BOOKING_FIELDS)
FEED_SCHEMA = struct_type(FEED_FIELDS)
LOG_SCHEMA = struct_type(LOG_FIELDS)
RUN_LOG_SCHEMA = struct_type(RUN_LOG_FIELDS)
RENTALS_SCHEMA = struct_type(RENTALS_FIELDS)
