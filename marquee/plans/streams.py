"""Streaming jobs over the landed tables, run until the landed files are consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.ingest import CURRENT_COLUMNS
from marquee.session import new_job_folder
from marquee.sinks.warehouse import Warehouse
from marquee.sources.tables import capture_runs, movie_matches, read_table, table_path
from marquee.streaming.payloads import MOVIE_FEED, Feed, stream_payloads, venue_feed
from marquee.streaming.shows import stream_show_rows


def show_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed show rows into every stored table; the final venue-feed current daily table."""
    wh = Warehouse(spark, new_job_folder(spark, "stream"))
    schema = spark.read.parquet(table_path(folder, "show_rows")).schema
    stream_show_rows(
        spark, table_path(folder, "show_rows"), schema, wh, capture_runs(spark, folder), movie_matches(spark, folder),
        read_table(spark, folder, "stored_movies"),
    )
    return wh.rows("current_daily").where(F.col("source") == "BMS").select(*CURRENT_COLUMNS)


def _landed_stream(spark: SparkSession, folder: str, table: str, feed: Feed) -> DataFrame:
    wh = Warehouse(spark, new_job_folder(spark, "stream"))
    path = table_path(folder, table)
    stream_payloads(spark, path, spark.read.parquet(path).schema, wh, feed)
    return wh.rows(feed.landed).select(*feed.columns)


def venue_payload_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream venue-feed payloads into landed show rows; the final landed rows."""
    return _landed_stream(spark, folder, "venue_payloads", venue_feed(read_table(spark, folder, "registry_records")))


def movie_page_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream movie-feed pages into landed show rows; the final landed rows."""
    return _landed_stream(spark, folder, "movie_pages", MOVIE_FEED)
