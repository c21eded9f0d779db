"""Dashboard filters, group-by reports and top-k views over the enriched table.

Each report is one aggregation (a single shuffle with partial aggregation before it) or
a filter. Results with a natural order carry full tie-breaks so they are deterministic.
Nothing is collected to the driver; callers collect only the small final reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions import format_money, format_timestamp, percent_of, refresh_clock
from ticketflow.functions.time_parts import as_datetime, date_literal, timestamp_literal

MONEY_SUM = "decimal(20,2)"
ALL = "All"


def _money_sum(c: str) -> Column:
    """A money sum as ``decimal(20,2)``."""
    return F.sum(c).cast(MONEY_SUM)


def _money_total(c: str) -> Column:
    """A sum that is 0.00 over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


# ---- filters of the detail view ------------------------------------------------------


def filter_date_range(
    df: DataFrame,
    start: dt.date | dt.datetime | str | None,
    end: dt.date | dt.datetime | str | None,
    whole_end_day: bool = False,
) -> DataFrame:
    """Keep rows with ``start <= booking_date <= end``, bounds at midnight.

    The end bound is midnight of the end day, so later times that day are out, as the
    dashboard's filter does; ``whole_end_day=True`` keeps the whole day instead. When
    either bound is missing no date test applies. A null date fails the test.
    """
    if start is None or end is None:
        return df
    lo = as_datetime(start)
    hi = as_datetime(end)
    ts = F.col("booking_date")
    if whole_end_day:
        out = df.where((ts >= timestamp_literal(lo)) & (ts < timestamp_literal(hi + dt.timedelta(days=1))))
    else:
        out = df.where((ts >= timestamp_literal(lo)) & (ts <= timestamp_literal(hi)))
    if "booking_date_only" in df.columns:
        # Implied by the test above; stated so that a table partitioned by show date
        # reads only the folders of the range.
        out = out.where(F.col("booking_date_only").between(date_literal(lo), date_literal(hi)))
    return out


def filter_status(df: DataFrame, status: str | None) -> DataFrame:
    """Rows whose status equals ``status`` exactly; ``"All"`` or ``None`` skips the test."""
    return df if status in (None, ALL) else df.where(F.col("status") == status)


def filter_movie(df: DataFrame, movie_id: str | None) -> DataFrame:
    """Rows of one movie, compared exactly; ``"All"`` or ``None`` skips the test."""
    return df if movie_id in (None, ALL) else df.where(F.col("movie_id") == movie_id)


def filtered_bookings(
    enriched: DataFrame,
    start=None,
    end=None,
    status: str | None = ALL,
    movie_id: str | None = ALL,
    whole_end_day: bool = False,
) -> DataFrame:
    """The dashboard's detail view: date range, status and movie filters on enriched rows.

    All three become predicates on the Parquet scan.
    """
    return (
        enriched.transform(lambda d: filter_date_range(d, start, end, whole_end_day))
        .transform(lambda d: filter_status(d, status))
        .transform(lambda d: filter_movie(d, movie_id))
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def select_labelled(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Pick columns and rename them for display, in the order given."""
    return df.select([F.col(src).alias(dst) for src, dst in labels.items()])


# ---- headline figures and charts -----------------------------------------------------


def key_metrics(filtered: DataFrame) -> DataFrame:
    """Rows, gross, active and lost revenue; one row, sums 0.00 over no rows."""
    return filtered.agg(
        F.count(F.lit(1)).alias("total_bookings"),
        _money_total("total_amount").alias("total_revenue"),
        _money_total("active_revenue").alias("active_revenue"),
        _money_total("lost_revenue").alias("lost_revenue"),
    )


def key_metrics_text(metrics: DataFrame, as_of) -> DataFrame:
    """The headline figures as display text, with the refresh time."""
    return metrics.select(
        "total_bookings",
        format_money("total_revenue").alias("total_revenue_text"),
        format_money("active_revenue").alias("active_revenue_text"),
        format_money("lost_revenue").alias("lost_revenue_text"),
        format_timestamp(refresh_clock(as_of)).alias("last_updated"),
    )


def revenue_by_status(filtered: DataFrame) -> DataFrame:
    """Gross revenue per non-null status, exact text."""
    return (
        filtered.where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(_money_sum("total_amount").alias("total_amount"))
    )


def status_distribution(filtered: DataFrame) -> DataFrame:
    """Rows and share per non-null status, largest first.

    The share's denominator is a window over the grouped result, one row per status, so
    the detail rows are shuffled once.
    """
    counts = filtered.where(F.col("status").isNotNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("bookings")
    )
    total = F.sum("bookings").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        "status", "bookings", percent_of(F.col("bookings"), total).alias("share_percent")
    ).orderBy(F.desc("bookings"), F.asc("status"))


def movie_performance(filtered: DataFrame) -> DataFrame:
    """Per movie: rows, gross revenue and tickets."""
    return filtered.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        _money_sum("total_amount").alias("revenue"),
        F.sum("ticket_count").cast("bigint").alias("tickets"),
    )


def movies_by_revenue(performance: DataFrame) -> DataFrame:
    """Movie performance, highest revenue first, ties by movie id."""
    return performance.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("movie_id"))


def distinct_movies(insights: DataFrame) -> DataFrame:
    """The movies offered in the movie filter."""
    return insights.select("movie_id").distinct()


def insights_leaderboard(insights: DataFrame) -> DataFrame:
    """The insights table as shown: highest active revenue first, ties by movie id."""
    return insights.select(
        "movie_id",
        "total_bookings",
        "total_active_revenue",
        "active_bookings",
        "cancelled_bookings",
        "cancellation_rate_percent",
    ).orderBy(F.desc_nulls_last("total_active_revenue"), F.asc_nulls_last("movie_id"))


def recent_enriched(enriched: DataFrame) -> DataFrame:
    """Ids, status, categories and revenues, newest change first (by a column not returned).

    Rows of one append share a timestamp; they follow by capture number (newest first),
    then by the returned columns.
    """
    shown = [
        "booking_id",
        "status",
        "booking_status_category",
        "booking_size_category",
        "price_category",
        "active_revenue",
        "lost_revenue",
    ]
    newest = [F.desc_nulls_last("change_timestamp"), F.desc_nulls_last("change_seq")]
    rows = enriched.select("change_timestamp", "change_seq", *shown)
    return rows.orderBy(*newest, *map(F.asc_nulls_last, shown)).select(*shown)


# ---- time and category breakdowns ----------------------------------------------------


def _booking_revenue() -> list[Column]:
    """Rows and the active and lost revenue sums."""
    return [
        F.count(F.lit(1)).alias("bookings"),
        _money_sum("active_revenue").alias("active_revenue"),
        _money_sum("lost_revenue").alias("lost_revenue"),
    ]


def bookings_by_hour(enriched: DataFrame) -> DataFrame:
    """Bookings and revenue per hour of the show time."""
    return enriched.where(F.col("booking_hour").isNotNull()).groupBy("booking_hour").agg(
        *_booking_revenue()
    )


def bookings_by_weekday(enriched: DataFrame) -> DataFrame:
    """Bookings and revenue per weekday of the show time, Sunday 0."""
    return enriched.where(F.col("day_of_week").isNotNull()).groupBy("day_of_week").agg(
        *_booking_revenue()
    )


def weekday_hour_grid(enriched: DataFrame) -> DataFrame:
    """Bookings and revenue per weekday and hour: the cells of a peak-time heat map."""
    return (
        enriched.where(F.col("booking_date").isNotNull())
        .groupBy("day_of_week", "booking_hour")
        .agg(*_booking_revenue())
    )


# Category columns of the category report, with the label each grouping carries.
CATEGORY_GROUPINGS = [
    ("status", "booking_status_category"),
    ("size", "booking_size_category"),
    ("price", "price_category"),
]


def revenue_by_category(enriched: DataFrame) -> DataFrame:
    """Bookings and revenues per status, size and price category, in one result.

    Each row is projected once per grouping (a three-way ``Expand``) and the result is
    aggregated in a single pass, so the detail rows are read and shuffled once.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(kind).alias("category_type"), F.col(col).alias("category"))
            for kind, col in CATEGORY_GROUPINGS
        ]
    )
    return (
        enriched.select(F.inline(pairs), "active_revenue", "lost_revenue")
        .groupBy("category_type", "category")
        .agg(*_booking_revenue())
    )


def top_time_slots(valid: DataFrame, k: int = 3) -> DataFrame:
    """Each movie's ``k`` best hours by active revenue, ties by the earlier hour.

    The window runs over the per-hour aggregate, at most 24 rows per movie, so even a
    very popular movie ranks in a small partition.
    """
    per_hour = (
        valid.where(F.col("booking_hour").isNotNull())
        .groupBy("movie_id", "booking_hour")
        .agg(
            _money_sum("active_revenue").alias("active_revenue"),
            F.count(F.lit(1)).alias("bookings"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("movie_id").orderBy(
            F.desc_nulls_last("active_revenue"), F.asc("booking_hour")
        )
    )
    return (
        per_hour.withColumn("slot_rank", rank.cast("bigint"))
        .where(F.col("slot_rank") <= k)
        .select("movie_id", "slot_rank", "booking_hour", "active_revenue", "bookings")
    )


def customer_patterns(enriched: DataFrame) -> DataFrame:
    """Per customer: bookings, tickets, spend, distinct movies and cancellation rate.

    Distinct movies come from a set per customer; its size is bounded by the catalogue
    of movies, not by the number of rows.
    """
    agg = enriched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("ticket_count").cast("bigint").alias("tickets"),
        _money_sum("active_revenue").alias("spend"),
        F.count_distinct("movie_id").alias("distinct_movies"),
        F.count_if(F.col("status") == "CANCELLED").alias("_cancelled"),
    )
    return agg.select(
        "customer_id",
        "bookings",
        "tickets",
        "spend",
        F.col("distinct_movies").cast("bigint").alias("distinct_movies"),
        percent_of("_cancelled", "bookings").alias("cancellation_rate_percent"),
    )


def daily_trend_measures() -> list[Column]:
    """Aggregates of the daily trend; usable in batch and streaming."""
    return [
        *_booking_revenue(),
        F.count_if(F.col("status") == "CANCELLED").alias("_cancelled"),
    ]


def finish_daily_trend(agg: DataFrame) -> DataFrame:
    """Order the daily trend's columns and add the cancellation rate."""
    return agg.select(
        "booking_date_only",
        "bookings",
        "active_revenue",
        "lost_revenue",
        percent_of("_cancelled", "bookings").alias("cancellation_rate_percent"),
    )


def daily_trend(enriched: DataFrame) -> DataFrame:
    """Bookings, revenues and cancellation rate per show date."""
    agg = (
        enriched.where(F.col("booking_date_only").isNotNull())
        .groupBy("booking_date_only")
        .agg(*daily_trend_measures())
    )
    return finish_daily_trend(agg)


def future_bookings_admitted(enriched: DataFrame, t1, t2) -> DataFrame:
    """Per movie, the rows dated in ``(t1, t2]``: invalid at ``t1``, valid at ``t2``, and the
    revenue they add to the insights when the clock moves from one to the other."""
    ts = F.col("booking_date")
    return (
        enriched.where((ts > refresh_clock(t1)) & (ts <= refresh_clock(t2)))
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("newly_valid_rows"),
            _money_sum("active_revenue").alias("added_active_revenue"),
            _money_sum("lost_revenue").alias("added_lost_revenue"),
            _money_sum("total_amount").alias("added_gross_revenue"),
        )
    )


# ---- approximate distinct counts -----------------------------------------------------

# Log2 of the registers of a sketch: about 0.8% standard error at 16 KB a group.
SKETCH_BITS = 14


def approx_distinct(df: DataFrame, key: str, value: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key``, as ``estimated_customers``.

    One pass of mergeable sketches, which are exact for small groups.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, bits))
    return df.groupBy(key).agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("estimated_customers"))


def approx_movie_reach(valid: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct customers per movie."""
    return approx_distinct(valid, "movie_id", "customer_id", bits)


def approx_daily_customers(enriched: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct customers per show date."""
    return approx_distinct(enriched.where(F.col("booking_date_only").isNotNull()), "booking_date_only", "customer_id", bits)


def customer_retention(current: DataFrame) -> DataFrame:
    """Per customer: current bookings, first and latest show date, and the share kept.

    ``current`` holds each booking once. Only a status of exactly ``CANCELLED`` counts as
    not kept.
    """
    show = F.to_date("booking_date")
    kept = F.count_if(~F.col("status").eqNullSafe("CANCELLED"))
    return (
        current.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.min(show).alias("first_show_date"),
            F.max(show).alias("latest_show_date"),
            kept.alias("kept_bookings"),
        )
        .withColumn("kept_percent", percent_of("kept_bookings", "bookings"))
    )


# ---- rentals -------------------------------------------------------------------------


def movies_booked_together(current: DataFrame) -> DataFrame:
    """Pairs of movies with customers in common, and how much more often than by chance.

    ``current`` holds each booking once. ``lift`` is the number of customers who booked both
    over the number expected if the choices were independent.

    Customers with the same movies are counted together before any pair is formed. A
    customer has at most one entry per movie, and each of their pairs is a row of the result,
    so even an account with very many bookings gives no more rows than the result has.
    """
    choices = current.groupBy("customer_id").agg(F.sort_array(F.collect_set("movie_id")).alias("movies"))
    baskets = choices.groupBy("movies").agg(F.count(F.lit(1)).alias("customers"))
    places = baskets.select("movies", "customers", F.posexplode("movies").alias("_at", "movie_id"))
    after = F.slice("movies", F.col("_at") + 2, F.size("movies"))
    pairs = places.select("movie_id", "customers", F.explode(after).alias("other_movie_id"))
    common = pairs.groupBy("movie_id", "other_movie_id").agg(F.sum("customers").alias("common_customers"))
    single = places.groupBy("movie_id").agg(F.sum("customers").alias("movie_customers"))
    other = single.select(F.col("movie_id").alias("other_movie_id"), F.col("movie_customers").alias("other_movie_customers"))
    everyone = baskets.agg(F.sum("customers").cast("double")).scalar()
    by_chance = F.col("movie_customers").cast("double") * F.col("other_movie_customers")
    return common.join(single, "movie_id").join(other, "other_movie_id").select(
        "movie_id", "other_movie_id", "common_customers", "movie_customers", "other_movie_customers",
        (F.col("common_customers") * everyone / by_chance).alias("lift"),
    )


def customer_spend(fact: DataFrame) -> DataFrame:
    """Per customer key: total and mean payment, refunds included; null key kept as a group."""
    return fact.groupBy("customer_key").agg(
        F.sum("amount").cast("decimal(22,2)").alias("total_amount_paid_so_far"),
        F.avg("amount").cast("decimal(16,6)").alias("average_amount_paid_so_dar"),
    )


# ---- generic -------------------------------------------------------------------------


def preview(df: DataFrame, n: int, order_by: list[Column]) -> DataFrame:
    """The first ``n`` rows in a total order; planned as a top-k, not a full sort."""
    return df.orderBy(*order_by).limit(n)
