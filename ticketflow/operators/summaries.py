"""Small daily summaries that answer questions about any period without the bookings.

Each show date has one row with a sketch: of its customers (a theta sketch, which also
allows intersections) or of its booking amounts (a KLL sketch, which knows quantiles).
Sketches of several days merge into the sketch of the period, so a long history is read
once, when its days are summarised. Sizes are fixed, whatever the number of bookings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2 to this power values per customer sketch: estimates are within 0.4% as a standard error.
CUSTOMER_BITS = 16
# Quantiles of merged sketches stay within about a third of a percentage point of rank.
AMOUNT_K = 1000


def daily_customers(enriched: DataFrame) -> DataFrame:
    """One sketch of the distinct customers per show date."""
    dated = enriched.where(F.col("booking_date_only").isNotNull())
    return dated.groupBy("booking_date_only").agg(F.theta_sketch_agg("customer_id", CUSTOMER_BITS).alias("customers"))


def returning_customers(daily: DataFrame) -> DataFrame:
    """For every two weeks with bookings, about how many customers they have in common.

    Weeks run from Sunday to Saturday and are named by their Sunday.
    """
    sunday = F.date_sub("booking_date_only", F.dayofweek("booking_date_only") - 1)
    weeks = daily.groupBy(sunday.alias("week")).agg(F.theta_union_agg("customers", CUSTOMER_BITS).alias("customers"))
    # One row per week from here on.
    dated = weeks.withColumn("last", F.max("week").over(Window.partitionBy(F.lit(0))))
    later = F.explode(F.expr("sequence(date_add(week, 7), last, INTERVAL 7 DAYS)"))
    asked = dated.where("week < last").select("week", "customers", later.alias("later_week"))
    other = weeks.select(F.col("week").alias("later_week"), F.col("customers").alias("later_customers"))
    return asked.join(other, "later_week").select(
        "week",
        "later_week",
        F.theta_sketch_estimate("customers").cast("double").alias("estimated_customers"),
        F.theta_sketch_estimate(F.theta_intersection("customers", "later_customers")).cast("double").alias("estimated_common"),
    )


def daily_amounts(enriched: DataFrame) -> DataFrame:
    """Per show date: the bookings with an amount, and a sketch of the amounts in cents."""
    known = enriched.where(F.col("booking_date_only").isNotNull() & F.col("total_amount").isNotNull())
    cents = known.select("booking_date_only", (F.col("total_amount") * 100).cast("bigint").alias("cents"))
    return cents.groupBy("booking_date_only").agg(
        F.count("cents").alias("bookings"), F.kll_sketch_agg_bigint("cents", AMOUNT_K).alias("amounts")
    )


def amount_percentiles(
    daily: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]], percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Booking amounts at the given percentiles for ranges of show dates, both ends included.

    A range without bookings has no rows.
    """
    asked = daily.sparkSession.createDataFrame(list(ranges), "start_date DATE, end_date DATE")
    days = asked.withColumn("booking_date_only", F.explode(F.sequence("start_date", "end_date")))
    periods = days.join(daily, "booking_date_only").groupBy("start_date", "end_date").agg(
        F.sum("bookings").alias("bookings"), F.kll_merge_agg_bigint("amounts", AMOUNT_K).alias("amounts")
    )
    found = [
        F.struct(F.lit(p).cast("bigint").alias("percentile"), F.kll_sketch_get_quantile_bigint("amounts", F.lit(p / 100)).alias("cents"))
        for p in percentiles
    ]
    rows = periods.select("start_date", "end_date", "bookings", F.inline(F.array(found)))
    amount = (F.col("cents").cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("amount")
    return rows.select("start_date", "end_date", "percentile", "bookings", amount)
