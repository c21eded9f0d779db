"""Keep a current-bookings table up to date from the change feed, as a stream.

Within a capture, ``DELETE`` rows come first and each removes one equal row if there
is one; then ``INSERT`` rows add theirs; an ``UPDATE`` row replaces every row of its
booking. Applied capture after capture, the number of copies ``c`` of one distinct row
follows ``c_s = max(c_{s-1} - d_s, 0) + i_s`` (``d_s`` deletes and ``i_s`` inserts of
that row in capture ``s``). Unrolled, the final count is

    c_n = max(sum_{s} (i_s - d_s), max_k (i_k + sum_{s > k} (i_s - d_s)))

with the starting count as an insert before the first capture. So any number of
captures is applied at once, with one aggregation per distinct row and a running sum
in capture order, without a loop over captures and without gathering any booking's
rows into one place: repeated copies of a row are counted, not listed.

That makes the table merge-on-read. The stream only appends each new capture's change
rows to the table's change folder (a Parquet file sink: exactly once across restarts,
and cheap per micro-batch however large the table is). Readers apply the changes to the
latest compacted base; :func:`compact_current_bookings` writes a new base now and then,
so reads stay short. Rows of bookings that no pending change touches pass through
untouched, by an anti join against the changed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ticketflow import schemas
from ticketflow.operators.changes import DELETE, INSERT, UPDATE, repeat_rows
from ticketflow.sources.tables import read_stream, typed_table
from ticketflow.streaming.ingest import DEFAULT_TRIGGER, kept_start, start_trigger
from ticketflow.streaming.snapshots import latest_committed_batch, latest_snapshot_folder, write_snapshot


def _key_match(left: DataFrame, right: DataFrame, key: str):
    return left[key].eqNullSafe(right[key])


def apply_captures(table: DataFrame, changes: DataFrame, key: str = "booking_id") -> DataFrame:
    """``table`` (a bag of rows) after applying the captures in ``changes`` in capture order.

    ``changes`` has the table's columns plus ``change_action`` and ``change_seq``; rows
    with no action are ignored. An ``UPDATE`` with a null key matches no booking and is
    added as a new row.
    """
    cols = list(table.columns)
    ch = changes.where(F.col("change_action").isNotNull())

    # Last update per booking: its capture number and its row.
    last_update = (
        ch.where((F.col("change_action") == UPDATE) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(F.col("change_seq"), F.struct(*cols).alias("row"))).alias("_u"))
        .select(key, F.col("_u.change_seq").alias("_useq"), F.col("_u.row").alias("_urow"))
    )

    # Deletes and inserts, counted per distinct row and capture.
    plain = ch.where(
        F.col("change_action").isin(DELETE, INSERT)
        | ((F.col("change_action") == UPDATE) & F.col(key).isNull())
    )
    counted = plain.groupBy(*cols, "change_seq").agg(
        F.count_if(F.col("change_action") != DELETE).alias("_i"),
        F.count_if(F.col("change_action") == DELETE).alias("_d"),
    )
    # Events at or before a booking's last update are replaced by it.
    counted = (
        counted.join(last_update.select(key, "_useq"), on=key, how="left")
        .where(F.col("_useq").isNull() | (F.col("change_seq") > F.col("_useq")))
        .select(*cols, "change_seq", "_i", "_d")
    )

    # Only rows of changed bookings are regrouped; the rest pass through as they are.
    affected = ch.select(key).distinct()
    untouched = table.join(affected, _key_match(table, affected, key), "left_anti")
    touched = (
        table.join(affected, _key_match(table, affected, key), "left_semi")
        .join(last_update.select(key), on=key, how="left_anti")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_c"))
    )

    start = touched.select(
        *cols,
        F.lit(-1).cast("bigint").alias("change_seq"),
        F.col("_c").alias("_i"),
        F.lit(0).cast("bigint").alias("_d"),
    )
    updates = last_update.select(
        *[F.col(f"_urow.{c}").alias(c) for c in cols],
        F.col("_useq").alias("change_seq"),
        F.lit(1).cast("bigint").alias("_i"),
        F.lit(0).cast("bigint").alias("_d"),
    )
    events = start.unionByName(updates).unionByName(counted)

    per_row = Window.partitionBy(*cols)
    running = per_row.orderBy("change_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("_i") - F.col("_d")
    folded = events.select(
        *cols,
        (F.col("_i") + F.sum(net).over(per_row) - F.sum(net).over(running)).alias("_term"),
        F.sum(net).over(per_row).alias("_total"),
    )
    final = folded.groupBy(*cols).agg(F.greatest(F.max("_total"), F.max("_term")).alias("_c"))
    return untouched.select(*cols).unionByName(repeat_rows(final, "_c").select(*cols))


def _changes(spark: SparkSession, table_root: str) -> DataFrame | None:
    try:
        return spark.read.schema(schemas.FEED_SCHEMA).parquet(f"{table_root}/changes")
    except AnalysisException:
        return None


def _base(spark: SparkSession, table_root: str, initial_path: str) -> tuple[DataFrame, int | None]:
    """The latest compacted base and the last capture it holds (``None`` for the initial table)."""
    folder = latest_snapshot_folder(spark, f"{table_root}/base")
    if folder is None:
        return typed_table(spark.read.parquet(initial_path), schemas.BOOKINGS_SCHEMA), None
    seq = latest_committed_batch(spark, f"{table_root}/base")
    return spark.read.schema(schemas.BOOKINGS_SCHEMA).parquet(folder), seq


def current_bookings(spark: SparkSession, table_root: str, initial_path: str) -> DataFrame:
    """The current bookings: the latest base with every later capture applied."""
    base, base_seq = _base(spark, table_root, initial_path)
    changes = _changes(spark, table_root)
    if changes is None:
        return base.select(*schemas.BOOKING_COLUMNS)
    if base_seq is not None:
        changes = changes.where(F.col("change_seq") > base_seq)
    return apply_captures(base.select(*schemas.BOOKING_COLUMNS), changes)


def compact_current_bookings(spark: SparkSession, table_root: str, initial_path: str) -> DataFrame:
    """Write the current bookings as a new base, labelled with the last capture it holds.

    Changes appended while compacting are left for the next base: the capture number is
    fixed before the merge. Returns the new base (or the old one when nothing is new).
    """
    base, base_seq = _base(spark, table_root, initial_path)
    base = base.select(*schemas.BOOKING_COLUMNS)
    changes = _changes(spark, table_root)
    if changes is None:
        return base
    pending = changes if base_seq is None else changes.where(F.col("change_seq") > base_seq)
    last = pending.agg(F.max("change_seq")).first()[0]
    if last is None:
        return base
    merged = apply_captures(base, pending.where(F.col("change_seq") <= last))
    folder = write_snapshot(merged, f"{table_root}/base", int(last))
    return spark.read.schema(schemas.BOOKINGS_SCHEMA).parquet(folder).select(*schemas.BOOKING_COLUMNS)


def upsert_current_bookings(
    spark: SparkSession,
    feed_path: str,
    table_root: str,
    checkpoint: str,
    after_seq: int,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start appending each new capture (``change_seq > after_seq``) to the table's changes.

    ``after_seq`` counts at the first start only; restarts on the same ``checkpoint`` go on
    from there, however far the log has moved since.

    Read the table with :func:`current_bookings`; compact it with
    :func:`compact_current_bookings`.
    """
    start = kept_start(spark, checkpoint, lambda: after_seq)
    feed = read_stream(spark, feed_path, schemas.FEED_SCHEMA).where(
        (F.col("change_seq") > start) & F.col("change_action").isNotNull()
    )
    writer = (
        feed.select(*schemas.FEED_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return start_trigger(writer, trigger).start(f"{table_root}/changes")
