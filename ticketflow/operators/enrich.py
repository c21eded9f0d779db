"""Cleaning and enrichment of the change log (silver), and its quality checks.

Enrichment is one filter and one projection: no shuffle, the same code for batch and
streaming. The validity flag depends on the clock, so the stored enriched table leaves
it out and readers add it with :func:`with_validity` at their own clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.functions import (
    active_revenue,
    booking_date_only,
    booking_hour,
    day_of_week,
    lost_revenue,
    percent_of,
    price_category,
    refresh_clock,
    size_category,
    status_category,
    validity_flag,
)



def reject_rules() -> list[tuple[str, Column]]:
    """The well-formedness rules as failure tests, in the order a rejected row reports them."""
    return [
        ("missing_booking_id", F.col("booking_id").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_movie_id", F.col("movie_id").isNull()),
        ("bad_ticket_count", ~F.coalesce(F.col("ticket_count") > 0, F.lit(False))),
        ("bad_ticket_price", ~F.coalesce(F.col("ticket_price") > 0, F.lit(False))),
    ]


def well_formed() -> Column:
    """True for rows with all three ids and a positive ticket count and price."""
    return (
        F.col("booking_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & (F.col("ticket_count") > 0)
        & (F.col("ticket_price") > 0)
    )


def drop_malformed(df: DataFrame) -> DataFrame:
    """Keep well-formed rows; a null count or price fails."""
    return df.where(well_formed())


def derived_columns() -> dict[str, Column]:
    """The eight clock-free columns that enrichment adds, by name."""
    return {
        "booking_status_category": status_category("status"),
        "booking_size_category": size_category("ticket_count"),
        "price_category": price_category("ticket_price"),
        "booking_date_only": booking_date_only("booking_date"),
        "booking_hour": booking_hour("booking_date"),
        "day_of_week": day_of_week("booking_date"),
        "active_revenue": active_revenue("status", "total_amount"),
        "lost_revenue": lost_revenue("status", "total_amount"),
    }


def enrich_stored(log: DataFrame) -> DataFrame:
    """The stored enriched table: well-formed log rows, log columns, then the derived ones."""
    derived = derived_columns()
    return drop_malformed(log).select(
        *[F.col(c) for c in schemas.LOG_COLUMNS],
        *[derived[c].alias(c) for c in schemas.DERIVED_COLUMNS],
    )


def with_validity(enriched: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Add ``is_valid_booking`` at the clock ``as_of``."""
    return enriched.withColumn("is_valid_booking", validity_flag(refresh_clock(as_of)))


def enrich_bookings(log: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Silver: the well-formed change rows with categories, time parts, revenues and validity."""
    return with_validity(enrich_stored(log), as_of)


def valid_only(enriched: DataFrame) -> DataFrame:
    """Rows whose validity flag is true."""
    return enriched.where(F.col("is_valid_booking"))


def quarantine_malformed(log: DataFrame) -> DataFrame:
    """The rows enrichment drops, each with ``reject_reason``, the first rule it fails."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(reject_rules()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return log.select(*[F.col(c) for c in schemas.LOG_COLUMNS], reason.alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )


def quality_measures(as_of: dt.datetime | str | None) -> list[Column]:
    """Aggregate columns of the data-quality report; usable in batch and streaming."""
    clock = refresh_clock(as_of)
    future = F.coalesce(F.col("booking_date") > clock, F.lit(False))
    failed = {name: test for name, test in reject_rules()}
    failed["future_booking_date"] = future
    any_failed = F.lit(False)
    for test in failed.values():
        any_failed = any_failed | test
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~any_failed).alias("valid_rows"),
        *[F.count_if(test).alias(name) for name, test in failed.items()],
    ]


def finish_quality_report(counts: DataFrame) -> DataFrame:
    """Order the report's columns and add ``valid_percent``."""
    return counts.select(
        "total_rows",
        "valid_rows",
        percent_of("valid_rows", "total_rows").alias("valid_percent"),
        "missing_booking_id",
        "missing_customer_id",
        "missing_movie_id",
        "bad_ticket_count",
        "bad_ticket_price",
        "future_booking_date",
    )


def quality_report(log: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Share of valid log rows before filtering, with a failure count per rule; one row."""
    return finish_quality_report(log.agg(*quality_measures(as_of)))
