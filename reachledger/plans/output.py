"""Helpers for writing job outputs concurrently and logging row counts and metrics."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reachledger.sources.csv_files import read_export, write_csv
from reachledger.sources.filesystem import replacing

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a staging path, replace any existing table on success, and read the result back."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_counted(
    rows: DataFrame, path: str, write: Callable[[DataFrame, str], object] = write_csv
) -> int:
    """Write ``rows`` and return the row count, using an ``Observation`` to avoid a second pass."""
    observation = Observation()
    write(rows.observe(observation, F.count("*").alias("rows")), path)
    count = observation.get.get("rows", 0)
    log.info("Wrote %d rows to %s", count, path)
    return count


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Write each table under its name as CSV with a header, preserving row order, and return the row counts."""
    write_tasks = {
        name: partial(write_counted, df, f"{folder}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(spark, write_tasks)


def report_metrics(metrics_df: DataFrame, path: str) -> None:
    """Write a small table of metrics, such as model error, as CSV and log up to 20 rows."""
    write_csv(metrics_df, path)
    for row in read_export(metrics_df.sparkSession, path, metrics_df.schema).take(20):
        log.info("%s: %s", path, row.asDict())
