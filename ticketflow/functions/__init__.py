"""Column expressions shared by batch and streaming jobs."""

from ticketflow.functions.categories import (
    active_revenue,
    lost_revenue,
    price_category,
    size_category,
    status_category,
    validity_flag,
)
from ticketflow.functions.numeric import format_money, format_timestamp, percent_of, safe_ratio
from ticketflow.functions.time_parts import booking_date_only, booking_hour, day_of_week, refresh_clock

__all__ = [
    "active_revenue",
    "booking_date_only",
    "booking_hour",
    "day_of_week",
    "format_money",
    "format_timestamp",
    "lost_revenue",
    "percent_of",
    "price_category",
    "refresh_clock",
    "safe_ratio",
    "size_category",
    "status_category",
    "validity_flag",
]
