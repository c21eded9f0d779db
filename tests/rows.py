"""Small booking rows built by the tests.

The bookings are made up for the tests; the seed scenario mirrors a five-row example
with two cancellations.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ticketflow import schemas

SEED_DAY = dt.datetime(2025, 9, 3)
SEED_AS_OF = dt.datetime(2025, 9, 4)
CREATED = dt.datetime(2025, 9, 3, 9, 0)
CANCELLED_AT = dt.datetime(2025, 9, 3, 12, 0)


def booking(bid, cid, mid, when, status, count, price, created=CREATED, updated=CREATED):
    total = None if count is None or price is None else Decimal(count) * Decimal(price)
    return (
        bid,
        cid,
        mid,
        when,
        status,
        count,
        None if price is None else Decimal(price),
        None if total is None else total.quantize(Decimal("0.01")),
        created,
        updated,
    )


def seed_rows():
    """Five BOOKED rows on one Wednesday morning."""
    spec = [
        ("B001", "C001", "M001", 0, 2, "15.00"),
        ("B002", "C002", "M002", 10, 1, "12.00"),
        ("B003", "C003", "M003", 15, 3, "20.00"),
        ("B004", "C004", "M004", 20, 4, "25.00"),
        ("B005", "C005", "M005", 25, 1, "10.00"),
    ]
    return [
        booking(b, c, m, SEED_DAY.replace(hour=10, minute=minute), "BOOKED", n, p)
        for b, c, m, minute, n, p in spec
    ]


def cancelled_seed_rows():
    """The seed rows after B001 and B003 are cancelled."""
    out = []
    for r in seed_rows():
        if r[0] in ("B001", "B003"):
            r = r[:4] + ("CANCELLED",) + r[5:9] + (CANCELLED_AT,)
        out.append(r)
    return out


def bookings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BOOKINGS_SCHEMA)


def log_rows(feed_rows, seq, stamp):
    """Log rows from (ten booking values, action, is_update) tuples of one capture."""
    return [r[:10] + (r[10], r[11], stamp, seq) for r in feed_rows]
