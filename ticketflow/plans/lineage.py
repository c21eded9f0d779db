"""Lineage of the insights: which change rows and source bookings each figure comes from.

Every insights figure is a sum or count over the valid enriched rows of one movie, and
every enriched row is one change row of the log. The lineage table lists, per
contributing change row, its movie, capture, action, what it adds to each money figure
and to each change-type count, and the booking it belongs to as it stands now (rebuilt
from the log), so a figure can be traced to the rows and bookings behind it and summed
back to the value shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators import changes as change_ops
from ticketflow.operators import enrich as enrich_ops


def insight_lineage(log: DataFrame, as_of) -> DataFrame:
    """One row per change row that counts in the insights at ``as_of``.

    The join to the rebuilt bookings is on the booking key: one row per booking on the
    current side, so adaptive execution can split a booking with a very long history.
    """
    contributing = enrich_ops.valid_only(enrich_ops.enrich_bookings(log, as_of))
    current = change_ops.current_state(log).select(
        "booking_id",
        F.col("status").alias("current_status"),
        F.col("movie_id").alias("current_movie_id"),
        F.col("total_amount").alias("current_total_amount"),
        F.col("change_seq").alias("current_change_seq"),
    )
    return contributing.join(current, on="booking_id", how="left").select(
        "movie_id",
        "booking_id",
        "change_seq",
        "change_timestamp",
        "change_action",
        "is_update",
        "status",
        F.col("active_revenue").alias("adds_active_revenue"),
        F.col("lost_revenue").alias("adds_lost_revenue"),
        F.col("total_amount").alias("adds_gross_revenue"),
        (F.col("change_action") == "INSERT").alias("counts_as_new_booking"),
        ((F.col("change_action") == "UPDATE") & F.col("is_update")).alias("counts_as_status_change"),
        (F.col("change_action") == "DELETE").alias("counts_as_deleted_booking"),
        F.col("current_change_seq").isNotNull().alias("booking_live"),
        "current_status",
        "current_movie_id",
        "current_total_amount",
    )


def lineage_totals(lineage: DataFrame) -> DataFrame:
    """Per movie, the insights figures summed back from the lineage rows."""
    return lineage.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.sum("adds_active_revenue").cast("decimal(20,2)").alias("total_active_revenue"),
        F.sum("adds_lost_revenue").cast("decimal(20,2)").alias("total_lost_revenue"),
        F.sum("adds_gross_revenue").cast("decimal(20,2)").alias("total_gross_revenue"),
        F.count_if("counts_as_new_booking").alias("new_bookings"),
        F.count_if("counts_as_status_change").alias("status_changes"),
        F.count_if("counts_as_deleted_booking").alias("deleted_bookings"),
    )
