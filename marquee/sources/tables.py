"""Readers of the landed tables.

Every table is one Parquet dataset named after the table inside a landing
folder: ``<folder>/<name>.parquet``. Readers select only the columns a job
asks for, so the scan's ReadSchema stays narrow and filters push down.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = (
    "show_rows",
    "venue_payloads",
    "movie_pages",
    "catalog_payloads",
    "registry_records",
    "listing_html",
    "city_catalog",
    "movie_matches",
    "stored_movies",
    "capture_runs",
)

# Tasks that parse the payloads of one part of a scan, at least.
TASKS_A_PART = 8
# Text that one task parses, about.
BYTES_A_TASK = 16 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read one landed table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def stream_path(path: str) -> str:
    """A pattern that names ``path`` alone. A stream reads a folder by its name, but a single file only by a pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def spread(payloads: DataFrame) -> DataFrame:
    """Spread payloads over the cluster before their bodies are parsed.

    Bodies are stored many times smaller than they are, and grow longer with
    the number of cinemas and sessions. So their text is measured first, and
    the number of tasks grows with it.
    """
    parallelism = payloads.sparkSession.sparkContext.defaultParallelism
    size = payloads.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    tasks = max(parallelism, TASKS_A_PART * payloads.rdd.getNumPartitions(), size // BYTES_A_TASK)
    return payloads.repartition(tasks, "payload_id")


def read_payloads(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of raw payload bodies, spread for parsing."""
    return spread(read_table(spark, folder, name))


def show_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "show_rows")


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capture_runs")


def movie_matches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_matches")
