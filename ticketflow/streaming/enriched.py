"""Maintain the enriched table from the change log as a stream.

Enrichment is stateless, so the stream is a filter and a projection per micro-batch
into a Parquet sink: no shuffle, no state. The validity flag depends on the clock and
is added by readers (:func:`ticketflow.operators.enrich.with_validity`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketflow import schemas
from ticketflow.operators.enrich import enrich_stored, with_validity
from ticketflow.sources.tables import read_stream
from ticketflow.streaming.ingest import DEFAULT_TRIGGER, start_trigger


def log_stream(
    spark: SparkSession, log_paths: Sequence[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """The change log as one stream over one or more Parquet locations."""
    streams = [read_stream(spark, p, schemas.LOG_SCHEMA, max_files_per_trigger) for p in log_paths]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def refresh_enriched(
    spark: SparkSession,
    log_paths: Sequence[str] | str,
    enriched_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start appending the enrichment of new log rows to the table at ``enriched_path``.

    ``partition_by=("booking_date_only",)`` lays the table out by show date, so readers
    filtering on a date range skip whole folders.
    """
    if isinstance(log_paths, str):
        log_paths = [log_paths]
    rows = enrich_stored(log_stream(spark, log_paths, max_files_per_trigger))
    writer = rows.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start_trigger(writer, trigger).start(enriched_path)


def read_enriched(spark: SparkSession, enriched_path: str, as_of=None) -> DataFrame:
    """The stored enriched table in its column order, with the validity flag at ``as_of``.

    Works for a plain or a date-partitioned table.
    """
    stored = spark.read.parquet(enriched_path).select(*schemas.ENRICHED_STORED_COLUMNS)
    return with_validity(stored, as_of)
