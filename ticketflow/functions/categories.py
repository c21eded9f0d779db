"""Business categories, revenue splits and the validity flag of a booking row.

All are plain ``Column`` expressions, so they stay inside whole-stage code generation
and work unchanged in streaming queries.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status text that counts as a live booking and as a cancellation; compared exactly.
BOOKED = "BOOKED"
CANCELLED = "CANCELLED"

# Category labels written to the enriched table.
ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"
UNKNOWN = "UNKNOWN"
SINGLE = "SINGLE"
GROUP = "GROUP"
LARGE_GROUP = "LARGE_GROUP"
BUDGET = "BUDGET"
STANDARD = "STANDARD"
PREMIUM = "PREMIUM"

# Ticket-count and price thresholds: 1 is a single booking, 2 to 4 a group, 5 or more a
# large group; a price below 10 is budget, 10 to 20 inclusive standard, above 20 premium.
GROUP_MIN_TICKETS = 2
GROUP_MAX_TICKETS = 4
LARGE_GROUP_MIN_TICKETS = 5
STANDARD_MIN_PRICE = Decimal("10")
STANDARD_MAX_PRICE = Decimal("20")


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast("decimal(10,2)")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_category(status: str | Column = "status") -> Column:
    """``ACTIVE`` for status exactly ``BOOKED``, ``INACTIVE`` for ``CANCELLED``, else ``UNKNOWN``."""
    s = _col(status)
    return F.when(s == BOOKED, ACTIVE).when(s == CANCELLED, INACTIVE).otherwise(UNKNOWN)


def size_category(
    count: str | Column = "ticket_count",
    group_min: int = GROUP_MIN_TICKETS,
    group_max: int = GROUP_MAX_TICKETS,
    large_min: int = LARGE_GROUP_MIN_TICKETS,
) -> Column:
    """``SINGLE`` for 1 ticket, ``GROUP`` for 2 to 4, ``LARGE_GROUP`` for 5 or more, else ``UNKNOWN``."""
    c = _col(count)
    return (
        F.when(c == 1, SINGLE)
        .when(c.between(group_min, group_max), GROUP)
        .when(c >= large_min, LARGE_GROUP)
        .otherwise(UNKNOWN)
    )


def price_category(
    price: str | Column = "ticket_price",
    standard_min: Decimal = STANDARD_MIN_PRICE,
    standard_max: Decimal = STANDARD_MAX_PRICE,
) -> Column:
    """``BUDGET`` below 10, ``STANDARD`` from 10 to 20 inclusive, ``PREMIUM`` above, null ``UNKNOWN``."""
    p = _col(price)
    return (
        F.when(p < F.lit(standard_min), BUDGET)
        .when(p.between(F.lit(standard_min), F.lit(standard_max)), STANDARD)
        .when(p > F.lit(standard_max), PREMIUM)
        .otherwise(UNKNOWN)
    )


def active_revenue(status: str | Column = "status", amount: str | Column = "total_amount") -> Column:
    """The amount of a ``BOOKED`` row, else 0.00, as ``decimal(10,2)``."""
    return F.when(_col(status) == BOOKED, _col(amount)).otherwise(zero_money()).cast("decimal(10,2)")


def lost_revenue(status: str | Column = "status", amount: str | Column = "total_amount") -> Column:
    """The amount of a ``CANCELLED`` row, else 0.00, as ``decimal(10,2)``."""
    return F.when(_col(status) == CANCELLED, _col(amount)).otherwise(zero_money()).cast("decimal(10,2)")


def validity_flag(as_of: Column) -> Column:
    """``is_valid_booking``: false for a missing id, a non-positive count or price, or a show
    time after the clock; true otherwise, including a null show time.

    Written as a chain of ``when`` so that a null test falls through instead of making the
    flag null.
    """
    return (
        F.when(
            F.col("booking_id").isNull() | F.col("customer_id").isNull() | F.col("movie_id").isNull(),
            False,
        )
        .when((F.col("ticket_count") <= 0) | (F.col("ticket_price") <= 0), False)
        .when(F.col("booking_date") > as_of, False)
        .otherwise(True)
    )
