"""One dashboard request: every panel of the booking dashboard from one filter choice.

Every panel over the filtered detail view (headline figures, status charts, movie table)
is a small aggregation of it; the insights table and the movie list read the unfiltered
insights, which the filters do not touch. The export is written in parallel by the
executors. ``panel_values`` gives what all panels show in one table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.operators import reports
from ticketflow.operators.changes import capture_block, number_in_order
from ticketflow.sources.sinks import export_csv, read_csv_export


@dataclass
class DashboardFilters:
    """The dashboard's filter choice; ``"All"`` skips a filter, missing dates skip the range."""

    start: dt.date | None = None
    end: dt.date | None = None
    status: str = reports.ALL
    movie_id: str = reports.ALL


@dataclass
class DashboardPanels:
    detail: DataFrame
    key_metrics: DataFrame
    key_metrics_text: DataFrame
    revenue_by_status: DataFrame
    status_distribution: DataFrame
    movie_performance: DataFrame
    insights: DataFrame
    movie_list: DataFrame
    export_folder: str | None


def dashboard_request(
    enriched: DataFrame,
    insights: DataFrame,
    filters: DashboardFilters,
    as_of,
    export_root: str | None = None,
) -> DashboardPanels:
    """Build every panel for one filter choice; export the detail rows when ``export_root`` is set."""
    detail = reports.filtered_bookings(enriched, filters.start, filters.end, filters.status, filters.movie_id)
    metrics = reports.key_metrics(detail)
    folder = export_csv(detail, export_root, as_of) if export_root else None
    return DashboardPanels(
        detail=detail,
        key_metrics=metrics,
        key_metrics_text=reports.key_metrics_text(metrics, as_of),
        revenue_by_status=reports.revenue_by_status(detail),
        status_distribution=reports.status_distribution(detail),
        movie_performance=reports.movies_by_revenue(reports.movie_performance(detail)),
        insights=reports.insights_leaderboard(insights),
        movie_list=reports.distinct_movies(insights),
        export_folder=folder,
    )


# Per panel of few rows: its columns with the labels they are shown under, and its order
# ("-": largest first).
SHOWN = {
    "key_metrics_text": (
        {
            "total_bookings": "Total Bookings",
            "total_revenue_text": "Total Revenue",
            "active_revenue_text": "Active Revenue",
            "lost_revenue_text": "Lost Revenue",
            "last_updated": "Last Updated",
        },
        ["last_updated"],
    ),
    "revenue_by_status": ({"status": "Status", "total_amount": "Revenue"}, ["status"]),
    "status_distribution": (
        {"status": "Status", "bookings": "Bookings", "share_percent": "Share %"},
        ["-bookings", "status"],
    ),
    "movie_performance": (
        {"movie_id": "Movie ID", "bookings": "Bookings", "revenue": "Revenue", "tickets": "Tickets"},
        ["-revenue", "movie_id"],
    ),
    "insights": (
        {
            "movie_id": "Movie ID",
            "total_bookings": "Total Bookings",
            "total_active_revenue": "Active Revenue",
            "active_bookings": "Active Bookings",
            "cancelled_bookings": "Cancelled Bookings",
            "cancellation_rate_percent": "Cancellation Rate %",
        },
        ["-total_active_revenue", "movie_id"],
    ),
    "movie_list": ({"movie_id": "Movie"}, ["movie_id"]),
}


def _cells(rows: DataFrame, panel: str, position: Column, labels: list[str]) -> DataFrame:
    """One row per value shown: panel, row position from 1, label and value as text."""
    values = [F.struct(F.lit(c).alias("label"), F.col(f"`{c}`").cast("string").alias("value")) for c in labels]
    return rows.select(F.lit(panel).alias("panel"), position.cast("bigint").alias("position"), F.inline(F.array(*values)))


def _detail_cells(rows: DataFrame, panel: str) -> DataFrame:
    """All detail rows, by capture and then by their other columns."""
    rows = reports.lowercase_columns(rows)
    order = ["change_seq", *(c for c in rows.columns if c != "change_seq")]
    numbered = number_in_order(rows.withColumn("_panel", F.lit(panel)), "_panel", order, "status", capture_block(1))
    return _cells(numbered, panel, F.col("_version"), rows.columns)


def panel_values(panels: DashboardPanels, spark) -> DataFrame:
    """What every panel shows: ``panel``, ``position`` of the row, ``label`` and ``value``.

    The export's values are read back from its files.
    """
    frames = [_detail_cells(panels.detail, "detail")]
    for name, (labels, order) in SHOWN.items():
        # A row per status or movie at most.
        by = [F.desc_nulls_last(c[1:]) if c[0] == "-" else F.asc_nulls_last(c) for c in order]
        place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*by))
        rows = getattr(panels, name).withColumn("_position", place)
        shown = reports.select_labelled(rows, {"_position": "_position", **labels})
        frames.append(_cells(shown, name.removesuffix("_text"), F.col("_position"), list(labels.values())))
    if panels.export_folder is not None:
        frames.append(_detail_cells(read_csv_export(spark, panels.export_folder, panels.detail.schema), "export"))
    return reduce(DataFrame.unionByName, frames)
