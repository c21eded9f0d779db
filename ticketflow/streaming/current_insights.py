"""Live insights over current bookings, each counted once, as the change log streams in.

Of every booking, one log row decides how it stands. When a micro-batch brings a row that
decides later, the batch's moves hold the row that decided before, to be taken back, and the
one that decides now. Which row decides does not depend on the order of arrival, and a
repeated row changes nothing. The moves of all batches are also the memory of the stream:
they are a stored table, so the number of bookings is not bounded by anyone's memory.

Every micro-batch adds its moves to stored totals per movie, show date and hour, all of
which can be subtracted from. Moves, totals and insights are committed under the batch's id,
and a batch that is replayed after a failure is not added twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StructType

from ticketflow import schemas
from ticketflow.operators import enrich as enrich_ops
from ticketflow.operators import insights as insight_ops
from ticketflow.operators.changes import DELETE, drop_old_images, latest_order
from ticketflow.streaming.enriched import log_stream
from ticketflow.streaming.ingest import DEFAULT_TRIGGER, start_trigger
from ticketflow.streaming.snapshots import committed_folders, is_committed, read_latest, write_snapshot

CELL = ["movie_id", "booking_date_only", "booking_hour"]
# Sums of money, with the column each adds up: a sum without any amount is null, not 0.
SUMS = {"total_active_revenue": "active_revenue", "total_lost_revenue": "lost_revenue", "total_gross_revenue": "total_amount"}
# Log rows, whether each counts for the insights, and 1 if it decides now or -1 if it did before.
MOVES = StructType([*schemas.LOG_SCHEMA.fields]).add("counts", BooleanType()).add("sign", IntegerType())
# After so many batches, the deciding rows are gathered anew, and older moves are not read again.
GATHER_EVERY = 100


def decisive_rows(log: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per log row: its booking, ``decides`` (the greatest wins) and whether it ``counts``."""
    rows = enrich_ops.with_validity(drop_old_images(log.where(F.col("booking_id").isNotNull())), as_of)
    counts = (F.col("change_action") != DELETE) & enrich_ops.well_formed() & F.col("is_valid_booking")
    return rows.select(
        "booking_id", latest_order(schemas.LOG_COLUMNS).alias("decides"), F.coalesce(counts, F.lit(False)).alias("counts")
    )


def _moves(new: DataFrame, known: DataFrame | None) -> DataFrame:
    """The rows that decide from now on, and those that they take over from."""
    rows = new.withColumn("known", F.lit(False))
    if known is not None:
        touched = known.join(new.select("booking_id").distinct(), "booking_id", "left_semi")
        rows = rows.unionByName(touched.withColumn("known", F.lit(True)))
    # Of equal rows the known one wins, with what it has counted for.
    row = F.struct("decides", "known", "counts")
    best = rows.groupBy("booking_id").agg(F.max(row).alias("now"), F.max(F.when(F.col("known"), row)).alias("before"))
    signed = F.array(*[F.struct(F.col(c).alias("row"), F.lit(sign).alias("sign")) for c, sign in (("now", 1), ("before", -1))])
    moves = best.where("NOT now.known").select(F.explode(F.filter(signed, lambda m: m["row"].isNotNull())).alias("m"))
    return moves.select("m.row.decides._row.*", "m.row.counts", "m.sign")


def _known_rows(spark: SparkSession, table_root: str, batch_id: int) -> DataFrame | None:
    """The rows that decided after any earlier batch; the greatest of a booking still does."""
    gathered = committed_folders(spark, f"{table_root}/bookings")
    since = max(gathered, default=0)
    folders = [f for batch, f in committed_folders(spark, f"{table_root}/moves", since - 1).items() if batch < batch_id]
    folders += [gathered[since]] if gathered else []
    if not folders:
        return None
    rows = spark.read.schema(MOVES).parquet(*folders).where("sign = 1")
    return rows.select("booking_id", latest_order(schemas.LOG_COLUMNS).alias("decides"), "counts")


def _gather(known: DataFrame, table_root: str, batch_id: int) -> None:
    """Store the rows that decide before this batch, one per booking."""
    best = known.groupBy("booking_id").agg(F.max(F.struct("decides", "counts")).alias("now"))
    write_snapshot(best.select("now.decides._row.*", "now.counts", F.lit(1).alias("sign")), f"{table_root}/bookings", batch_id)


def _cell_totals(moves: DataFrame) -> DataFrame:
    """The measures that the moves add to or take from every movie, date and hour."""
    rows = moves.where("counts").withColumns(enrich_ops.derived_columns()).withColumn("is_valid_booking", F.lit(True))
    totals = rows.groupBy("sign", *CELL).agg(
        *insight_ops.additive_measures(), *[F.count(c).alias(f"_n_{name}") for name, c in SUMS.items()]
    )
    measures = [(c, kind) for c, kind in totals.dtypes if c not in ("sign", *CELL)]
    return totals.select(*CELL, *[(F.col("sign") * F.coalesce(c, F.lit(0))).cast(kind).alias(c) for c, kind in measures])


def _added(totals: DataFrame) -> DataFrame:
    measures = [(c, kind) for c, kind in totals.dtypes if c not in CELL]
    added = totals.groupBy(*CELL).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in measures])
    return added.where("total_bookings > 0")


def stream_current_insights(
    spark: SparkSession,
    log_paths: Sequence[str] | str,
    table_root: str,
    checkpoint: str,
    as_of: dt.datetime | str,
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping insights over current bookings at the clock ``as_of``.

    The newest table is the latest snapshot at ``table_root/insights``. A movie without a
    valid booking is absent.
    """
    log = log_stream(spark, [log_paths] if isinstance(log_paths, str) else log_paths, max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        if not is_committed(spark, f"{table_root}/moves", batch_id):
            earlier = _known_rows(spark, table_root, batch_id)
            if earlier is not None and batch_id % GATHER_EVERY == 0:
                _gather(earlier, table_root, batch_id)
            write_snapshot(_moves(decisive_rows(batch, as_of), earlier), f"{table_root}/moves", batch_id)
        if not is_committed(spark, f"{table_root}/totals", batch_id):
            moves = read_latest(spark, f"{table_root}/moves", MOVES)
            stored, new = read_latest(spark, f"{table_root}/totals"), _cell_totals(moves)
            write_snapshot(_added(new if stored is None else stored.unionByName(new)), f"{table_root}/totals", batch_id)
        known = {name: F.when(F.col(f"_n_{name}") > 0, F.col(name)) for name in SUMS}
        hour = {"_hour_mask": F.expr("shiftleft(1L, CAST(booking_hour AS INT))")}
        totals = read_latest(spark, f"{table_root}/totals").withColumns(known | hour)
        days = insight_ops.added_up(totals.drop("booking_hour"), "movie_id", "booking_date_only")
        write_snapshot(insight_ops.insights_from_totals(days, None), f"{table_root}/insights", batch_id)

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return start_trigger(writer, trigger).start()
