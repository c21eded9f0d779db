"""Per-movie insights (gold).

The measures are sums over day totals: one row per movie and show date, with a row for
bookings without a date and a 24-bit mask of the hours seen. Day totals of separate rows
can be added up, so a refresh needs the stored totals and what is new, not the history. A
movie with a large share of the rows is merged before the shuffle and spread over its days.

Streams allow one aggregation only. They group by movie at once and keep a set of dates,
which the calendar bounds, not the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions import percent_of, refresh_clock, safe_ratio
from ticketflow.functions.categories import (
    ACTIVE,
    BUDGET,
    GROUP,
    INACTIVE,
    LARGE_GROUP,
    PREMIUM,
    SINGLE,
    STANDARD,
)
from ticketflow.operators.enrich import enrich_bookings, valid_only

MONEY_SUM = "decimal(20,2)"


def booking_counts() -> list[Column]:
    """Rows, valid rows and invalid rows."""
    return [
        F.count("booking_id").alias("total_bookings"),
        F.count_if(F.col("is_valid_booking")).alias("valid_bookings"),
        F.count_if(~F.col("is_valid_booking")).alias("invalid_bookings"),
    ]


def revenue_totals() -> list[Column]:
    """Active, lost and gross revenue sums."""
    return [
        F.sum("active_revenue").cast(MONEY_SUM).alias("total_active_revenue"),
        F.sum("lost_revenue").cast(MONEY_SUM).alias("total_lost_revenue"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_gross_revenue"),
    ]


def status_breakdown() -> list[Column]:
    """Rows per status category."""
    return [
        F.count_if(F.col("booking_status_category") == ACTIVE).alias("active_bookings"),
        F.count_if(F.col("booking_status_category") == INACTIVE).alias("cancelled_bookings"),
    ]


def size_breakdown() -> list[Column]:
    """Rows per size category."""
    return [
        F.count_if(F.col("booking_size_category") == SINGLE).alias("single_bookings"),
        F.count_if(F.col("booking_size_category") == GROUP).alias("group_bookings"),
        F.count_if(F.col("booking_size_category") == LARGE_GROUP).alias("large_group_bookings"),
    ]


def price_breakdown() -> list[Column]:
    """Rows per price category."""
    return [
        F.count_if(F.col("price_category") == BUDGET).alias("budget_bookings"),
        F.count_if(F.col("price_category") == STANDARD).alias("standard_bookings"),
        F.count_if(F.col("price_category") == PREMIUM).alias("premium_bookings"),
    ]


def change_breakdown() -> list[Column]:
    """Rows per change type: new bookings, status changes and deletions."""
    return [
        F.count_if(F.col("change_action") == "INSERT").alias("new_bookings"),
        F.count_if((F.col("change_action") == "UPDATE") & F.col("is_update")).alias("status_changes"),
        F.count_if(F.col("change_action") == "DELETE").alias("deleted_bookings"),
    ]


def active_hours_mask() -> Column:
    """The hours of the day with bookings, one bit each."""
    return F.bit_or(F.expr("shiftleft(1L, CAST(booking_hour AS INT))")).alias("_hour_mask")


def activity_span() -> list[Column]:
    """Distinct show dates and hours of the day, in forms that streams allow."""
    return [F.size(F.collect_set("booking_date_only")).alias("_days"), active_hours_mask()]


def additive_measures() -> list[Column]:
    """The measures that add up over any split of the rows."""
    return [
        *booking_counts(),
        *revenue_totals(),
        *status_breakdown(),
        *size_breakdown(),
        *price_breakdown(),
        *change_breakdown(),
    ]


def insight_aggregates() -> list[Column]:
    """Every aggregate behind the insights table, for one ``agg`` call."""
    return [*additive_measures(), *activity_span()]


def day_totals(valid: DataFrame) -> DataFrame:
    """The measures of valid enriched rows per movie and show date (null dates included)."""
    return valid.groupBy("movie_id", "booking_date_only").agg(*additive_measures(), active_hours_mask())


def added_up(totals: DataFrame, *keys: str, also: Sequence[Column] = ()) -> DataFrame:
    """Sums of the measures in day totals per ``keys``, in their own types."""
    sums = [(c, kind) for c, kind in totals.dtypes if c not in ("movie_id", "booking_date_only", "_hour_mask")]
    measures = [F.sum(c).cast(kind).alias(c) for c, kind in sums]
    return totals.groupBy(*keys).agg(*measures, F.bit_or("_hour_mask").alias("_hour_mask"), *also)


def add_day_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Day totals of all rows behind two tables of day totals."""
    return added_up(stored.unionByName(new), "movie_id", "booking_date_only")


def insights_from_totals(totals: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Insights per movie from day totals."""
    agg = added_up(totals, "movie_id", also=[F.count("booking_date_only").alias("_days")])
    return finish_insights(agg, refresh_clock(as_of))


def finish_insights(agg: DataFrame, refreshed_at: Column, keys: tuple[str, ...] = ("movie_id",)) -> DataFrame:
    """Turn the aggregates into the insights columns: rates, averages, spans and the stamp."""
    return agg.select(
        *keys,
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
        percent_of("cancelled_bookings", "total_bookings").alias("cancellation_rate_percent"),
        percent_of("active_bookings", "total_bookings").alias("active_rate_percent"),
        safe_ratio("total_active_revenue", "active_bookings").alias("avg_revenue_per_active_booking"),
        F.col("_days").cast("bigint").alias("booking_days"),
        F.coalesce(F.bit_count("_hour_mask"), F.lit(0)).cast("bigint").alias("active_hours"),
        percent_of("valid_bookings", "total_bookings").alias("data_quality_score"),
        refreshed_at.alias("refresh_timestamp"),
    )


def insights_from_valid(valid: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Insights over enriched rows already restricted to valid ones."""
    return insights_from_totals(day_totals(valid), as_of)


def movie_insights(enriched: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Gold: one row per movie with a valid enriched row, every measure over its valid rows."""
    return insights_from_valid(valid_only(enriched), as_of)


def movie_daily_insights(enriched: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Gold at day grain: the insights measures per movie and show date, over valid rows.

    Rows with no show date are left out; ``booking_days`` is therefore 1 on every row.
    """
    valid = valid_only(enriched).where(F.col("booking_date_only").isNotNull())
    agg = day_totals(valid).withColumn("_days", F.lit(1))
    return finish_insights(agg, refresh_clock(as_of), keys=("movie_id", "booking_date_only"))


def movie_insights_from_log(log: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Enrich the log at ``as_of`` and aggregate it per movie."""
    return movie_insights(enrich_bookings(log, as_of), as_of)
