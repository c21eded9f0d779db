"""Writers: whole tables and the CSV export."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.time_parts import as_datetime

# Text form of timestamps in CSV files; keeps microseconds so values round-trip.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Folder name prefix and time pattern of an export.
EXPORT_PREFIX = "movie_bookings_"
EXPORT_STAMP = "%Y%m%d_%H%M%S"


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet table at ``path``; an existing path is an error."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def save_as_table(df: DataFrame, name: str, path: str) -> str:
    """Write ``df`` to the new folder ``path`` and point the catalog table ``name`` at it.

    The table is external: replacing an earlier version only repoints the name and keeps
    the earlier files. A managed table of that name is refused, since replacing it would
    delete its data.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; choose another name")
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return path


def publish_capture(capture: DataFrame, feed_path: str) -> None:
    """Add one capture's rows to the change feed as one committed batch.

    The rows are first appended to the feed's staging folder; then the feed's publisher,
    one checkpointed stream per feed, moves what is newly staged into the feed through
    Spark's file sink. The sink's metadata log makes each moved batch visible to readers
    of the feed at once, so a stream listing the feed while a capture is being written
    never sees part of it. Nothing is overwritten or removed. Captures of one feed are
    published by one process at a time.
    """
    spark = capture.sparkSession
    feed = feed_path.rstrip("/")
    capture.write.mode("append").parquet(f"{feed}_staging")
    query = (
        spark.readStream.schema(capture.schema)
        .parquet(f"{feed}_staging")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{feed}_publisher")
        .trigger(availableNow=True)
        .start(feed)
    )
    query.awaitTermination()


def csv_options(for_write: bool) -> dict[str, str]:
    """Options under which CSV written here reads back to the same values.

    A null is an empty field, and empty text a quoted empty field.
    """
    opts = {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
        "dateFormat": "yyyy-MM-dd",
        "encoding": "UTF-8",
    }
    if for_write:
        opts.update(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    else:
        opts.update(multiLine="true")
    return opts


def export_csv(df: DataFrame, root: str, as_of: dt.datetime | str) -> str:
    """Export ``df`` as CSV files with a header row into ``root/movie_bookings_<yyyyMMdd_HHmmss>``.

    The files are written in parallel by the executors; no row passes through the driver.
    Returns the folder written.
    """
    folder = f"{root.rstrip('/')}/{EXPORT_PREFIX}{as_datetime(as_of).strftime(EXPORT_STAMP)}"
    df.write.mode("errorifexists").options(**csv_options(for_write=True)).csv(folder)
    return folder


def read_csv_export(spark, folder: str, schema) -> DataFrame:
    """Read an export back with the schema it was written with."""
    # No text of the export equals this stand-in for quoted empty fields.
    empty = uuid.uuid4().hex
    rows = spark.read.schema(schema).options(**csv_options(for_write=False), emptyValue=empty).csv(folder)
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.when(F.col(c) == empty, "").otherwise(F.col(c)) for c in texts})
