"""Ingest jobs: replay capture runs into the stored tables.

Each job ingests the runs it names into a fresh warehouse folder (under the
session's ``spark.marquee.warehouse``, else ``spark.sql.warehouse.dir``)
and returns the table it is about. The full pipeline writes every table;
the single-table jobs write only their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ingest, landing, merges, shows
from marquee.operators.sessions import SESSION_LOG
from marquee.session import new_job_folder
from marquee.sinks.warehouse import Warehouse
from marquee.sources.files import INGEST_ROW, read_whole_arrays
from marquee.sources.tables import capture_runs, movie_matches, read_payloads, read_table, show_rows

CURRENT_COLUMNS = (
    "variant_key", "date_for", "shows", "gross", "sold", "total_seats", "venues", "fastfilling", "housefull",
    "occupancy", "cities", "nett_cr_est", "fetched_at",
)


def replay(
    spark: SparkSession,
    folder: str,
    run_filter: Column | None = None,
    tables: Iterable[str] = ingest.ALL_TABLES,
    warehouse: Warehouse | None = None,
) -> Warehouse:
    """Ingest every run of ``capture_runs`` matching ``run_filter`` into a warehouse."""
    runs = capture_runs(spark, folder)
    if run_filter is not None:
        runs = runs.where(run_filter)
    wh = warehouse or Warehouse(spark, new_job_folder(spark, "ingest"))
    rows = show_rows(spark, folder).join(runs.select("run_id"), "run_id", "left_semi")
    ingest.ingest_runs(wh, rows, runs, movie_matches(spark, folder), read_table(spark, folder, "stored_movies"), tables)
    return wh


def current_tables(wh: Warehouse) -> DataFrame:
    """Both current tables, tagged by feed and mode."""
    daily, advance = (
        wh.rows(table).select("source", F.lit(mode).alias("mode"), *CURRENT_COLUMNS)
        for mode, table in (("daily", "current_daily"), ("advance", "current_advance"))
    )
    return daily.unionByName(advance)


def raw_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Take both feeds' raw payloads into every stored table; the current tables.

    Payloads that fail a check go to the quarantine table with their status.
    """
    wh = Warehouse(spark, new_job_folder(spark, "raw-ingest"))
    ingest_payloads(
        wh, read_payloads(spark, folder, "venue_payloads"), read_payloads(spark, folder, "movie_pages"),
        read_table(spark, folder, "registry_records"), capture_runs(spark, folder), movie_matches(spark, folder),
        read_table(spark, folder, "stored_movies"),
    )
    return current_tables(wh)


def ingest_payloads(
    wh: Warehouse, venue_payloads: DataFrame, movie_pages: DataFrame, registry: DataFrame, runs: DataFrame,
    matches: DataFrame, stored_movies: DataFrame,
) -> None:
    """Ingest the payloads of complete runs. Ingesting them again, with or without late ones, is safe."""
    rows = landing.payload_show_rows(venue_payloads, movie_pages, registry, runs)
    ingest.ingest_runs(wh, rows, runs, matches, stored_movies, (*ingest.ALL_TABLES, SESSION_LOG))
    landing.quarantine_payloads(wh, {"venue": venue_payloads, "movie": movie_pages})


def ingest_combined_files(
    wh: Warehouse, paths: Sequence[str], runs: DataFrame, matches: DataFrame, stored_movies: DataFrame
) -> None:
    """Load finished combined files; a broken one stops the load before any table changes."""
    rows = read_whole_arrays(wh.spark, paths, INGEST_ROW, strict=True).drop("file_path", "array_pos")
    # Every table's merge reads the runs several times, and would parse all files for each.
    loaded = runs.join(rows.select("run_id").distinct(), "run_id", "left_semi").checkpoint(eager=True)
    ingest.ingest_runs(wh, rows, loaded, matches, stored_movies, (*ingest.ALL_TABLES, SESSION_LOG))


def _venue_feed(mode: str) -> Column:
    return (F.col("feed") == "venue_feed") & (F.col("mode") == mode)


def venue_feed_daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay venue-feed daily runs; the current daily table (one row per variant)."""
    wh = replay(spark, folder, _venue_feed("daily"))
    return wh.rows("current_daily").where(F.col("source") == "BMS").select(*CURRENT_COLUMNS)


def venue_feed_advance_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay venue-feed advance runs; the current advance table (per variant and date)."""
    wh = replay(spark, folder, _venue_feed("advance"))
    return wh.rows("current_advance").where(F.col("source") == "BMS").select(*CURRENT_COLUMNS)


def movie_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay movie-feed runs; both current tables of the movie feed, tagged by mode."""
    wh = replay(spark, folder, F.col("feed") == "movie_feed")
    daily = wh.rows("current_daily")
    advance = wh.rows("current_advance")
    parts = []
    for mode, table in (("daily", daily), ("advance", advance)):
        if table is not None:
            parts.append(table.where(F.col("source") == "District").select(F.lit(mode).alias("mode"), *CURRENT_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def venue_show_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The venue-feed session log after every venue-feed run."""
    wh = replay(spark, folder, F.col("feed") == "venue_feed", tables=["show_log_bms"])
    return wh.rows("show_log_bms").select(
        "show_date", "session_key", "variant_key", "total_seats", "sold", "available", "gross", "occupancy",
        "first_seen_at", "last_updated_at", "mins_left",
    )


def movie_show_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The movie-feed session log after every movie-feed run."""
    wh = replay(spark, folder, F.col("feed") == "movie_feed", tables=["show_log_district"])
    return wh.rows("show_log_district").select(
        "show_date", "session_key", "variant_key", "total_seats", "sold", "available", "gross", "occupancy",
        "first_seen_at", "last_updated_at", "movie",
    )


def snapshot_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """History rows of every run, variant and show date of both feeds."""
    wh = replay(spark, folder, tables=["history"])
    return wh.rows("history").select(
        "source", "mode", "variant_key", "date_for", "snapshot_at", "shows", "gross", "sold", "total_seats",
        "occupancy", "nett_cr_est",
    )


def city_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The per-city table after every run of both feeds."""
    wh = replay(spark, folder, tables=["city"])
    return wh.rows("city").select(
        "source", "mode", "variant_key", "date_for", "city", "state", "region", "shows", "gross", "sold",
        "total_seats", "venues", "fastfilling", "housefull", "occupancy",
    )


def chain_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The per-chain table after every run of both feeds."""
    wh = replay(spark, folder, tables=["chain"])
    return wh.rows("chain").select(
        "source", "mode", "variant_key", "date_for", "chain", "is_pic", "sold_adj", "gross_adj", "shows", "gross",
        "sold", "total_seats", "venues", "fastfilling", "housefull", "occupancy",
    )


def movie_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The shared movies table after every run of both feeds, from the stored movies."""
    wh = replay(spark, folder, tables=["movies"])
    return wh.rows("movies").select("slug", "canonical_name", "norm_key", "first_seen_at", "last_updated")


def variant_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The shared variant dimension after every run of both feeds."""
    wh = replay(spark, folder, tables=["variants"])
    return wh.rows("variants").select("variant_key", "movie_slug", "language", "lang_group", "format", "created_at")


def upsert_show_log(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed merge of daily-run session records into a log built from advance runs.

    The stored table holds the last advance-run record of every session; the
    daily runs' records, applied in capture order, overwrite its counts while
    the variant and first capture time stay as first stored.
    """
    rows = shows.with_date(shows.dedupe_first(shows.normalize_show_rows(show_rows(spark, folder))))
    records = rows.select(
        "source", F.col("date_for").alias("show_date"), shows.session_key(rows).alias("session_key"),
        F.col("movie").alias("variant_key"), F.col("captured_at").alias("first_captured_at"),
        "captured_at", "total_seats", "sold", "available", "gross", "mode", "file_name", "pos",
    )
    keys = ["source", "show_date", "session_key"]
    update = ["captured_at", "total_seats", "sold", "available", "gross"]
    order = ["captured_at", "file_name", "pos"]
    cols = [*keys, "variant_key", "first_captured_at", *update]
    stored = merges.upsert(None, records.where(F.col("mode") == "advance").select(*cols, *order[1:]), keys, update,
                           order).select(*cols)
    changes = records.where(F.col("mode") == "daily").select(*cols, *order[1:])
    return merges.upsert(stored, changes, keys, update, order).select(*cols)
