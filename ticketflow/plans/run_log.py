"""The run log: one appended record per run of a scheduled job.

The log is an append-only Parquet table in the run-log schema. Batch ids count the
runs of one job; run ids count all runs. Both are read from the log itself, which
holds one small row per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ticketflow import schemas

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


def read_run_log(spark: SparkSession, path: str):
    try:
        return spark.read.schema(schemas.RUN_LOG_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schemas.RUN_LOG_SCHEMA)


def append_run(
    spark: SparkSession,
    path: str,
    name: str,
    scheduled_time: dt.datetime,
    start_time: dt.datetime | None,
    state: str,
    input_rows: int | None,
    error: str | None = None,
) -> dict:
    """Append one run record; its batch id is one above the job's previous one."""
    ids = read_run_log(spark, path).agg(
        F.max("run_id").alias("run_id"),
        F.max(F.when(F.col("name") == name, F.col("batch_id"))).alias("batch_id"),
    ).first()
    record = {
        "run_id": int(ids["run_id"] or 0) + 1,
        "name": name,
        "batch_id": int(ids["batch_id"] or 0) + 1,
        "scheduled_time": scheduled_time,
        "refresh_start_time": start_time,
        "state": state,
        "input_rows": input_rows,
        "error": error,
    }
    row = tuple(record[c] for c in schemas.RUN_LOG_COLUMNS)
    spark.createDataFrame([row], schemas.RUN_LOG_SCHEMA).write.mode("append").parquet(path)
    return record
