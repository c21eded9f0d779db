"""Rates, ratios and display formats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 places, as ``decimal(5,2)``.

    The factor is a decimal literal so the whole computation stays in exact decimal
    arithmetic; a float factor would turn it into a double and round differently.
    Null when ``whole`` is 0.
    """
    ratio = F.try_divide(_col(part) * F.lit(Decimal("100.0")), _col(whole))
    return F.round(ratio, 2).cast("decimal(5,2)")


def safe_ratio(total: str | Column, n: str | Column, scale: int = 2, precision: int = 20) -> Column:
    """``total / n`` rounded half up to ``scale`` places; null when ``n`` is 0."""
    return F.round(F.try_divide(_col(total), F.nullif(_col(n), F.lit(0))), scale).cast(
        f"decimal({precision},{scale})"
    )


def format_money(amount: str | Column) -> Column:
    """Money as display text: ``$``, thousands separated by commas, two decimals (``$1,234.50``).

    A negative amount has its sign after the ``$``.
    """
    return F.concat(F.lit("$"), F.format_number(_col(amount), 2))


def format_timestamp(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp as text in the given pattern."""
    return F.date_format(_col(ts), pattern)
