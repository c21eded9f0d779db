"""Change capture and change-log operators.

A snapshot difference is computed as a bag: both snapshots are reduced to counts per
distinct row with one aggregation (partial aggregation first, so many copies of one row
cost one row in the shuffle), and only rows whose counts differ are kept. Keys that
occur exactly once on each side turn a changed pair into an update.

Rebuilding a table from the log picks, per key, the greatest row under a composite
order with one ``max`` over a struct: a plain aggregation, so one booking with a huge
history is merged partially on every executor rather than sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.functions import percent_of, refresh_clock

INSERT = "INSERT"
DELETE = "DELETE"
UPDATE = "UPDATE"

# Largest array built while repeating one row; larger counts are generated in chunks.
REPEAT_CHUNK = 4096


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with 0 or less vanish), then the column dropped.

    Generation is two-level, so no array longer than ``REPEAT_CHUNK`` is built even when
    one row has very many copies.
    """
    n = F.col(count_col)
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / REPEAT_CHUNK).cast("bigint"))
    outer = df.where(n > 0).withColumn("_chunk", F.explode(chunks))
    size = F.least(n - F.col("_chunk") * REPEAT_CHUNK, F.lit(REPEAT_CHUNK).cast("bigint"))
    inner = outer.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
    return inner.drop("_chunk", "_copy", count_col)


def bag_counts(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Per distinct row (nulls equal): its copies in ``before`` (``_nb``) and ``after`` (``_na``)."""
    tagged = before.select(*columns, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*columns, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    return tagged.groupBy(*columns).agg(
        F.sum("_b").cast("bigint").alias("_nb"), F.sum("_a").cast("bigint").alias("_na")
    )


def capture_changes(
    before: DataFrame,
    after: DataFrame,
    key: str | None = "booking_id",
    encoding: str = "pair",
    columns: list[str] | None = None,
) -> DataFrame:
    """Net changes from ``before`` to ``after`` as change rows.

    A key that is not null and occurs exactly once in each snapshot with different rows
    is an update: with ``encoding="pair"`` a ``DELETE`` of the old row plus an ``INSERT``
    of the new one, both with ``is_update`` true; with ``encoding="single"`` one ``UPDATE``
    row with the new values. Everything else is compared as bags: each surplus copy in
    ``before`` is a ``DELETE`` and each surplus copy in ``after`` an ``INSERT``, with
    ``is_update`` false. Equal rows give nothing. ``key=None`` compares whole snapshots
    as bags. Output: the compared columns, ``change_action``, ``is_update``.
    """
    if encoding not in ("pair", "single"):
        raise ValueError(f"unknown encoding {encoding!r}")
    columns = list(columns or before.columns)
    counts = bag_counts(before, after, columns)
    if key is not None:
        # Rows without a key are never updates; their own values spread them over tasks.
        spread = F.when(F.col(key).isNull(), F.xxhash64(*columns))
        copies = Window.partitionBy(key, spread)
        counts = counts.withColumns({"_kb": F.sum("_nb").over(copies), "_ka": F.sum("_na").over(copies)})
        once = F.col(key).isNotNull() & (F.col("_kb") == 1) & (F.col("_ka") == 1)
    flagged = counts.withColumn("is_update", F.lit(False) if key is None else once).where(F.col("_nb") != F.col("_na"))
    surplus = F.abs(F.col("_nb") - F.col("_na"))
    action = F.when(F.col("_nb") > F.col("_na"), F.lit(DELETE)).otherwise(F.lit(INSERT))
    rows = flagged.select(
        *columns, action.alias("change_action"), "is_update", surplus.alias("_copies")
    )
    out = repeat_rows(rows, "_copies")
    if encoding == "single":
        out = collapse_updates(out)
    return out.select(*columns, "change_action", "is_update")


def collapse_updates(changes: DataFrame) -> DataFrame:
    """One-row update encoding: drop the old image of each update and label the new one ``UPDATE``."""
    old_image = (F.col("change_action") == DELETE) & F.col("is_update")
    new_image = (F.col("change_action") == INSERT) & F.col("is_update")
    return changes.where(~F.coalesce(old_image, F.lit(False))).withColumn(
        "change_action",
        F.when(F.coalesce(new_image, F.lit(False)), F.lit(UPDATE)).otherwise(F.col("change_action")),
    )


def stamp_changes(changes: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Log rows from feed rows: drop rows with no action, add the append time.

    ``as_of=None`` stamps the statement's (or micro-batch's) local time, one value for
    all rows of one append.
    """
    return changes.where(F.col("change_action").isNotNull()).select(
        *[F.col(c) for c in schemas.BOOKING_COLUMNS],
        "change_action",
        "is_update",
        refresh_clock(as_of).alias("change_timestamp"),
        F.col("change_seq").cast("bigint").alias("change_seq"),
    )


def pending_changes(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Feed rows of captures the log has not taken; reading consumes nothing.

    The log side is reduced to its distinct capture numbers, which grow with time rather
    than with the data; adaptive execution broadcasts it when it is small.
    """
    taken = log.select("change_seq").distinct()
    return feed.join(taken, on="change_seq", how="left_anti").select(*feed.columns)


def pending_change_count(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Size of the backlog, as ``pending_changes``."""
    return pending_changes(feed, log).agg(F.count(F.lit(1)).alias("pending_changes"))


def drop_old_images(log: DataFrame) -> DataFrame:
    """Drop the ``DELETE`` rows that carry the old values of an update."""
    old_image = (F.col("change_action") == DELETE) & F.col("is_update")
    return log.where(~F.coalesce(old_image, F.lit(False)))


def latest_order(columns: list[str]) -> Column:
    """Struct whose maximum is the row that decides a booking's state."""
    not_delete = F.coalesce(F.col("change_action") != DELETE, F.lit(True))
    return F.struct(
        F.col("change_seq").alias("_seq"),
        not_delete.alias("_live"),
        F.col("updated_at").alias("_updated"),
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
    )


def current_state(log: DataFrame, key: str = "booking_id", at: dt.datetime | str | None = None) -> DataFrame:
    """Rebuild the source table from the change log.

    Per key, the rows of its last capture decide: a booking whose last capture holds only
    ``DELETE`` rows is gone; otherwise its row is the non-``DELETE`` one with the latest
    ``updated_at`` (null lowest), further ties to the greatest other values in table
    order. Old images of updates are ignored and repeated rows count once (a maximum is
    unchanged by repeats). ``at`` keeps only rows appended by then. Output: the log
    columns of the chosen row, so the result can be enriched like the log.
    """
    columns = list(log.columns)
    rows = log.where(F.col(key).isNotNull())
    if at is not None:
        rows = rows.where(F.col("change_timestamp") <= refresh_clock(at))
    latest = drop_old_images(rows).groupBy(key).agg(F.max(latest_order(columns)).alias("_m"))
    return latest.where(F.col("_m._live")).select("_m._row.*")


def state_at_time(log: DataFrame, at: dt.datetime | str, key: str = "booking_id") -> DataFrame:
    """The source table as it stood at ``at``, rebuilt from log rows appended by then."""
    return current_state(log, key=key, at=at)


def state_at_capture(log: DataFrame, seq: int, key: str = "booking_id") -> DataFrame:
    """The source table right after capture ``seq``."""
    return current_state(log.where(F.col("change_seq") <= seq), key=key)


# Captures whose rows of one key are numbered together: a day at one capture a minute.
BLOCK_CAPTURES = 1440


def number_in_order(df: DataFrame, key: str, order: list[str], value: str, block: Column, distinct: bool = False) -> DataFrame:
    """Add ``_version`` (1, 2, 3... per ``key`` in ``order``) and ``_previous`` (``value`` of the
    row before, within the key) to every row.

    ``order`` names columns, ascending with nulls first, and ``block`` must rise with
    them. Rows are numbered within each key and block. The last row of each block then tells
    the key's later blocks how many rows came before them, and the value that ended them.
    So a key's history is spread over as many tasks as it has blocks. Rows without a key
    are one block. With ``distinct``, rows that are equal in ``key`` and ``order`` count once;
    the order puts them side by side, so they need no shuffle of their own.
    """
    rows = df.withColumn("_block", F.when(F.col(key).isNotNull(), block))
    local = Window.partitionBy(key, "_block").orderBy(*[F.asc_nulls_first(c) for c in order])
    number = F.dense_rank().over(local) if distinct else F.row_number().over(local)
    numbered = rows.withColumns({"_local": number, "_before": F.lag(value).over(local)})
    if distinct:
        # Of equal rows, only the first has as many rows before it as their rank says.
        numbered = numbered.withColumn("_first", F.row_number().over(local) == F.rank().over(local)).where("_first")
    ends = rows.withColumns({"_n": number, "_ends": F.lead(F.lit(True)).over(local).isNull()}).where("_ends")
    by_block = Window.partitionBy(key).orderBy(F.asc_nulls_first("_block"))
    earlier = F.sum("_n").over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    offsets = ends.withColumns({"_offset": earlier, "_carry": F.lag(value).over(by_block)}).select(
        F.col(key).alias("_key"), F.col("_block").alias("_own"), "_offset", "_carry"
    )
    # A key's first block, which is the one without a number if there is any, needs no offset. So
    # plain equality will do, and the numbered rows stay in their partitions.
    later = offsets.where(F.col("_offset").isNotNull())
    joined = numbered.join(later, (F.col(key) == F.col("_key")) & (F.col("_block") == F.col("_own")), "left")
    return joined.select(
        *df.columns,
        (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("bigint").alias("_version"),
        F.when(F.col("_local") == 1, F.col("_carry")).otherwise(F.col("_before")).alias("_previous"),
    )


def capture_block(captures: int = BLOCK_CAPTURES) -> Column:
    """The block of captures that a row's ``change_seq`` falls into."""
    return F.floor(F.col("change_seq") / captures)


def versions(log: DataFrame, key: str = "booking_id", block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """The log rows of each booking in order, with ``_version`` and ``_previous`` status.

    Repeated rows count once; rows without a key and old images of updates are left out.
    """
    rows = drop_old_images(log.where(F.col(key).isNotNull()))
    rest = [c for c in log.columns if c not in (key, "change_seq", "updated_at", "change_action")]
    order = ["change_seq", "updated_at", "change_action", *rest]
    return number_in_order(rows, key, order, "status", capture_block(block_captures), distinct=True)


def audit_trail(log: DataFrame, key: str = "booking_id") -> DataFrame:
    """Each booking's changes in order, with a version number and the status before each.

    Repeated rows count once and old images of updates are dropped; ``change_action``
    reads ``UPDATE`` for rows that come from an update.
    """
    return versions(log, key).select(
        key,
        F.col("_version").alias("version"),
        "change_seq",
        "change_timestamp",
        F.when(F.col("is_update"), F.lit(UPDATE)).otherwise(F.col("change_action")).alias("change_action"),
        "status",
        F.col("_previous").alias("previous_status"),
        "ticket_count",
        "total_amount",
        "updated_at",
    )


def status_transitions(trail: DataFrame) -> DataFrame:
    """Counts of (previous status, status, change type) over audit steps after the first."""
    return (
        trail.where(F.col("version") > 1)
        .groupBy(
            F.col("previous_status").alias("from_status"),
            F.col("status").alias("to_status"),
            "change_action",
        )
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def dedupe_change_log(log: DataFrame) -> DataFrame:
    """The log with repeated rows (equal on every column, nulls equal) kept once."""
    return log.distinct()


def duplicate_change_rows(log: DataFrame) -> DataFrame:
    """Rows that occur two or more times, with their number of ``copies``."""
    return (
        log.groupBy(*log.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def net_changes_between_captures(log: DataFrame, a: int, b: int, key: str = "booking_id") -> DataFrame:
    """The net effect of captures ``a+1 .. b`` per booking, as change rows of the pair encoding.

    Both states (after capture ``a`` and after capture ``b``) come from one aggregation
    per booking: two struct maxima, one over the rows up to ``a``. Each state holds at
    most one row per booking, so the change rows follow per booking without a second
    shuffle: a changed booking gives a ``DELETE`` of its old row and an ``INSERT`` of the
    new one (``is_update`` true), a new booking an ``INSERT``, a removed one a ``DELETE``.
    """
    columns = list(log.columns)
    rows = drop_old_images(log.where(F.col(key).isNotNull() & (F.col("change_seq") <= b)))
    order = latest_order(columns)
    states = rows.groupBy(key).agg(
        F.max(F.when(F.col("change_seq") <= a, order)).alias("_a"),
        F.max(order).alias("_b"),
    )
    return _change_rows(states, _live_row("_a"), _live_row("_b"))


def _live_row(state: str) -> Column:
    """The booking columns of a state by :func:`latest_order`; null if the booking is gone."""
    live = F.coalesce(F.col(f"{state}._live"), F.lit(False))
    return F.when(live, F.struct(*[F.col(f"{state}._row.{c}").alias(c) for c in schemas.BOOKING_COLUMNS]))


def _change_rows(states: DataFrame, old: Column, new: Column) -> DataFrame:
    """The change rows that turn ``old`` into ``new``, two booking rows or nulls per row of ``states``."""
    changed = old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)

    def change(row: Column, action: str, is_update: bool) -> Column:
        return F.struct(row.alias("row"), F.lit(action).alias("change_action"), F.lit(is_update).alias("is_update"))

    candidates = F.array(
        F.when(changed, change(old, DELETE, True)),
        F.when(changed, change(new, INSERT, True)),
        F.when(old.isNull() & new.isNotNull(), change(new, INSERT, False)),
        F.when(old.isNotNull() & new.isNull(), change(old, DELETE, False)),
    )
    emitted = states.select(F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("_c"))
    return emitted.select("_c.row.*", "_c.change_action", "_c.is_update")


def correcting_changes(log: DataFrame, source: DataFrame, key: str = "booking_id") -> DataFrame:
    """The change rows that the log lacks to agree with the source table again.

    They are needed after captures were lost. Of a booking that the source holds more than
    once, the row with the latest ``updated_at`` counts, then the greatest other values;
    source rows without a key are left out. The log's state and the source row of a booking
    meet in one aggregation, so no side is joined or held in memory.
    """
    booking = F.struct(*schemas.BOOKING_COLUMNS)
    logged = drop_old_images(log.where(F.col(key).isNotNull())).select(key, latest_order(list(log.columns)).alias("_l"))
    wanted = source.where(F.col(key).isNotNull()).select(key, F.struct("updated_at", booking.alias("row")).alias("_s"))
    states = logged.unionByName(wanted, allowMissingColumns=True).groupBy(key).agg(F.max("_l").alias("_l"), F.max("_s").alias("_s"))
    return _change_rows(states, _live_row("_l"), F.col("_s.row"))


def reconcile_log_with_snapshot(log: DataFrame, snapshot: DataFrame, key: str = "booking_id") -> DataFrame:
    """Bookings on which the state rebuilt from the log and a source snapshot disagree.

    ``issue`` is ``duplicate_in_snapshot`` (two or more different snapshot rows),
    ``missing_in_log``, ``missing_in_snapshot`` or ``different``; ``differing_columns``
    lists the unequal columns of a ``different`` booking in table order.

    One aggregation per booking over both inputs gives everything: the rebuilt state
    (struct maximum over the log rows) and the smallest and largest snapshot row. The
    snapshot holds two different rows for a booking exactly when those two differ, so
    no booking's rows are ever collected.
    """
    columns = list(schemas.BOOKING_COLUMNS)
    log_rows = drop_old_images(log.where(F.col(key).isNotNull()))
    snap_struct = F.struct(*[F.col(c) for c in columns])
    null_snap = F.lit(None).cast(snapshot.select(snap_struct.alias("s")).schema["s"].dataType)
    null_log = F.lit(None).cast(log_rows.select(latest_order(list(log.columns)).alias("l")).schema["l"].dataType)
    both = log_rows.select(key, latest_order(list(log.columns)).alias("_l"), null_snap.alias("_s")).unionByName(
        snapshot.where(F.col(key).isNotNull()).select(key, null_log.alias("_l"), snap_struct.alias("_s"))
    )
    per_booking = both.groupBy(key).agg(
        F.max("_l").alias("_l"), F.min("_s").alias("_smin"), F.max("_s").alias("_smax")
    )
    in_log = F.coalesce(F.col("_l._live"), F.lit(False))
    in_snap = F.col("_smax").isNotNull()
    repeated = in_snap & ~F.col("_smin").eqNullSafe(F.col("_smax"))
    diff_names = F.concat_ws(
        ",",
        *[F.when(~F.col(f"_smax.{c}").eqNullSafe(F.col(f"_l._row.{c}")), F.lit(c)) for c in columns],
    )
    issue = (
        F.when(repeated, F.lit("duplicate_in_snapshot"))
        .when(in_snap & ~in_log, F.lit("missing_in_log"))
        .when(in_log & ~in_snap, F.lit("missing_in_snapshot"))
        .when(in_log & in_snap & (diff_names != ""), F.lit("different"))
    )
    return per_booking.select(
        key,
        issue.alias("issue"),
        F.when(issue == "different", diff_names).alias("differing_columns"),
    ).where(F.col("issue").isNotNull())


# A cancellation made less than this many hours before the show counts as late.
LATE_CANCELLATION_HOURS = 24


def cancellation_lead_time(log: DataFrame, late_hours: float = LATE_CANCELLATION_HOURS) -> DataFrame:
    """Per movie: cancellations and how long before the show they came.

    A cancellation is an update that sets status exactly ``CANCELLED`` on a booking that
    had another one before, with a show time and an ``updated_at``; a later edit of a
    cancelled booking is none. Repeated log rows count once. ``mean_lead_hours`` is the mean of
    show time minus change time (negative when cancelled after the show);
    ``late_cancellations`` came less than ``late_hours`` before the show.
    """
    rows = versions(log).where(
        ((F.col("change_action") == UPDATE) | F.col("is_update"))
        & (F.col("status") == "CANCELLED")
        & ~F.col("_previous").eqNullSafe("CANCELLED")
        & F.col("movie_id").isNotNull()
        & F.col("booking_date").isNotNull()
        & F.col("updated_at").isNotNull()
    )
    lead = F.expr("timestampdiff(MICROSECOND, updated_at, booking_date)") / F.lit(3_600_000_000.0)
    agg = rows.select("movie_id", lead.alias("_lead")).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.avg("_lead").alias("mean_lead_hours"),
        F.count_if(F.col("_lead") < late_hours).alias("late_cancellations"),
    )
    return agg.withColumn("late_share_percent", percent_of("late_cancellations", "cancellations"))
