"""Alerts on unusual booking and cancellation patterns.

Per movie and show date, the day's bookings and cancellation rate are compared with the
movie's own baseline over its other days:

- ``booking_spike``: the day's bookings exceed the mean of the movie's other days by more
  than ``spike_sigmas`` spreads. The spread is the other days' standard deviation, or the
  square root of their mean plus one where that is larger, which allows for small counts;
- ``cancellation_spike``: the day's cancellation rate exceeds that of the other days by
  ``cancel_jump_points`` percentage points, and by more than ``spike_sigmas`` standard
  errors of a rate over that many bookings.

A day is never part of its own baseline, and a movie with a single day has none.

The per-day table is one aggregation; the baselines are a second aggregation over it,
one row per movie, joined back (adaptive execution broadcasts it when small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPIKE_SIGMAS = 3.0
CANCEL_JUMP_POINTS = 25.0


def daily_movie_activity(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(F.col("booking_date_only").isNotNull())
        .groupBy("movie_id", "booking_date_only")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        )
    )


def unusual_pattern_alerts(
    enriched: DataFrame,
    spike_sigmas: float = SPIKE_SIGMAS,
    cancel_jump_points: float = CANCEL_JUMP_POINTS,
) -> DataFrame:
    """Alert rows: movie, show date, alert type, observed value, baseline and threshold."""
    daily = daily_movie_activity(enriched)
    totals = daily.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum("bookings").alias("_bookings"),
        F.sum(F.col("bookings") * F.col("bookings")).alias("_squares"),
        F.sum("cancelled").alias("_cancelled"),
    )
    day = daily.join(totals.where("_days > 1"), on="movie_id")
    others, rest = F.col("_days") - 1, F.col("_bookings") - F.col("bookings")
    mean = rest / others
    variance = (F.col("_squares") - F.col("bookings") * F.col("bookings")) / others - mean * mean
    spike_limit = mean + spike_sigmas * F.sqrt(F.greatest(variance, mean + 1))
    # One booking of each kind is added, so that few other bookings do not look certain.
    rate = (F.col("_cancelled") - F.col("cancelled") + 1) / (rest + 2)
    error = F.sqrt(rate * (1 - rate) / F.col("bookings"))
    cancel_limit = 100 * (rate + F.greatest(F.lit(cancel_jump_points / 100), spike_sigmas * error))
    day_rate = 100 * F.col("cancelled") / F.col("bookings")
    candidates = F.array(
        F.struct(
            F.lit("booking_spike").alias("alert_type"),
            (F.col("bookings") > spike_limit).alias("fired"),
            F.col("bookings").cast("double").alias("observed"),
            mean.alias("baseline"),
            spike_limit.alias("threshold"),
        ),
        F.struct(
            F.lit("cancellation_spike").alias("alert_type"),
            (day_rate > cancel_limit).alias("fired"),
            day_rate.alias("observed"),
            (100 * rate).alias("baseline"),
            cancel_limit.alias("threshold"),
        ),
    )
    # Both rules are tested on one pass over the per-day table.
    return (
        day.select("movie_id", "booking_date_only", F.inline(candidates))
        .where(F.col("fired"))
        .drop("fired")
    )
