"""Mutations of a bookings snapshot: insert, update and delete as new snapshots.

Parquet tables have no row-level update, so each mutation returns a new DataFrame; the
caller writes it to a new location. Every function works on any schema with the named
columns and runs as one narrow projection or filter, with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.time_parts import refresh_clock

# Columns filled from the clock when a new row omits them.
CLOCK_DEFAULT_COLUMNS = ("created_at", "updated_at")


# Largest magnitude a ``decimal(10,2)`` amount can hold.
MAX_AMOUNT = Decimal("99999999.99")


def computed_total(df: DataFrame) -> DataFrame:
    """Set ``total_amount = ticket_count * ticket_price`` as ``decimal(10,2)``.

    Null when either factor is null. A product that does not fit is an error in any SQL
    mode, never a silent null.
    """
    product = F.col("ticket_count") * F.col("ticket_price")
    checked = F.when(
        F.abs(product) > F.lit(MAX_AMOUNT),
        F.raise_error(F.concat(F.lit("total_amount does not fit decimal(10,2): "), product.cast("string"))),
    ).otherwise(product)
    return df.withColumn("total_amount", checked.cast("decimal(10,2)"))


def column_defaults(
    rows: DataFrame,
    as_of: dt.datetime | str | None = None,
    columns: tuple[str, ...] = CLOCK_DEFAULT_COLUMNS,
) -> DataFrame:
    """Add the clock-default columns that ``rows`` omits. Given columns, nulls included, stay."""
    clock = refresh_clock(as_of)
    missing = {c: clock for c in columns if c not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def insert_rows(
    table: DataFrame, rows: DataFrame, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Append ``rows`` to ``table`` by column name, as the bookings table's defaults would.

    Omitted clock columns take ``as_of``, the total is computed, and columns still missing
    are null. No key is checked, since the table enforces none.
    """
    new = computed_total(column_defaults(rows, as_of))
    new = new.select(
        [
            (F.col(f.name) if f.name in new.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema.fields
        ]
    )
    return table.unionByName(new)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Set ``assignments`` on rows where ``cond`` is true; null or false leaves a row as it was.

    All assignments see the old values, as in one SQL ``UPDATE``. ``total_amount`` is
    recomputed afterwards when a factor changed.
    """
    hit = F.coalesce(cond, F.lit(False))
    cols = []
    for f in df.schema.fields:
        if f.name in assignments:
            new = assignments[f.name]
            new = new if isinstance(new, Column) else F.lit(new)
            cols.append(F.when(hit, new.cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(cols)
    if {"ticket_count", "ticket_price"} & set(assignments) and "total_amount" in df.columns:
        out = computed_total(out).select(df.columns)
    return out


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is null or false stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))
