"""The session log of both feeds, and reports that count each screening once.

The log has one row per feed, show date and session key. It lies in folders
by show date and, within a date, by a group that the cinema's name decides,
so looking up one cinema reads one folder a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.measures import occupancy
from marquee.functions.numeric import money, to_money_units
from marquee.functions.text import split_variant_key, utrim
from marquee.operators import shows
from marquee.sinks.warehouse import NTH, Warehouse

SESSION_LOG = "session_log"
SESSION_KEY = ("source", "show_date", "session_key")
# Folders a date. A cinema's sessions of a date lie in one of them.
VENUE_GROUPS = 8
EXPORT_ORDER = ("movie", "city", "venue", "time", "file_name", "pos")
LOG_COLUMNS = (
    *SESSION_KEY, "variant_key", "venue", "time", "session_id", "audi", "chain", "city", "state", "total_seats", "sold",
    "available", "gross", "occupancy", "mins_left", "first_seen_at", "last_updated_at",
)


def venue_group(text: Column) -> Column:
    """Folder of a cinema's name or of a session key, which begins with the name."""
    return F.pmod(F.xxhash64(F.substring_index(text, "|", 1)), F.lit(VENUE_GROUPS)).cast("int")


def session_rows(staged: DataFrame) -> DataFrame:
    """Log records of staged rows, with their place ``nth`` among a run's rows of one session key.

    Staged rows are unique by screening. Two of them can only share a key,
    which joins the screening's fields by '|', where a field holds a '|'
    itself, so only such rows are put in order.
    """
    rows = staged.withColumns({
        "show_date": F.col("date_for"), "session_key": shows.session_key(staged), "venue_group": venue_group(shows.session_key(staged)),
        "occupancy": occupancy(F.col("sold"), F.col("total_seats")),
        "mins_left": F.when(F.col("source") == "BMS", F.col("mins_left")),
        "first_seen_at": F.col("as_of"), "last_updated_at": F.col("as_of"),
    })
    barred = F.greatest(*[F.col(c).contains("|") for c in shows.SCREENING_KEY])
    within = Window.partitionBy("run_id", *SESSION_KEY).orderBy(*EXPORT_ORDER)
    return rows.where(~barred).withColumn(NTH, F.lit(1)).unionByName(
        rows.where(barred).withColumn(NTH, F.row_number().over(within))
    )


def session_log(wh: Warehouse) -> DataFrame | None:
    """The stored log. A venue-feed session keeps its first variant, a movie-feed one has the latest."""
    log = wh.rows(SESSION_LOG)
    if log is None:
        return None
    variant = F.when(F.col("source") == "BMS", F.col("movie")).otherwise(F.col("variant_key"))
    return log.withColumn("variant_key", variant)


def venue_sessions(wh: Warehouse, venue: str) -> DataFrame | None:
    """All logged sessions of one cinema, by its exact name; other groups' folders aren't read."""
    log = session_log(wh)
    return None if log is None else log.where((F.col("venue_group") == venue_group(F.lit(venue))) & (F.col("venue") == venue))


def gap_filled_totals(log: DataFrame) -> DataFrame:
    """Totals per show date and variant that count each cinema from one feed a date.

    All venue-feed sessions count. Movie-feed sessions fill in cinemas that
    the venue feed lacks that date; a cinema without a usable name matches
    none. Names match without regard to case and outer white space.
    """
    name = F.lower(utrim(F.col("venue")))
    named = log.withColumn("_name", F.when(~name.isin("", "unknown"), name))
    covered = named.where((F.col("source") == "BMS") & F.col("_name").isNotNull()).select("show_date", "_name").distinct()
    filling = named.where(F.col("source") == "District").join(covered, ["show_date", "_name"], "left_anti")
    counted = named.where(F.col("source") == "BMS").unionByName(filling).select(
        "show_date", "variant_key", "sold", "total_seats", to_money_units(F.col("gross")).alias("_units"),
        (F.col("source") == "District").alias("_filled"),
    )
    totals = counted.groupBy("show_date", "variant_key").agg(
        F.count(F.lit(1)).alias("shows"), F.sum("sold").alias("sold"), F.sum("total_seats").alias("total_seats"),
        F.sum("_units").alias("_units"), F.count_if("_filled").alias("filled_shows"),
        F.sum(F.when(F.col("_filled"), F.col("_units")).otherwise(F.lit(0))).alias("_filled_units"),
    )
    return totals.select(
        "show_date", "variant_key", "shows", "sold", "total_seats", money(F.col("_units")).alias("gross"),
        occupancy(F.col("sold"), F.col("total_seats")).alias("occupancy"), "filled_shows",
        money(F.col("_filled_units")).alias("filled_gross"),
    )


def movie_collections(totals: DataFrame) -> DataFrame:
    """Takings of each movie per show date, to date, and against the calendar day before.

    ``totals`` are ``gap_filled_totals``; all variants of a name count
    together. A window holds one movie's days, one row each.
    """
    name, _, _ = split_variant_key(F.col("variant_key"))
    days = totals.groupBy(name.alias("movie"), "show_date").agg(
        F.sum("shows").alias("shows"), F.sum("sold").alias("sold"), F.sum(to_money_units(F.col("gross"))).alias("_units")
    )
    by_day = Window.partitionBy("movie").orderBy(F.unix_date("show_date"))
    to_date = by_day.rangeBetween(Window.unboundedPreceding, 0)
    before = F.sum("_units").over(by_day.rangeBetween(-1, -1))
    return days.select(
        "movie", "show_date", "shows", "sold", money(F.col("_units")).alias("gross"),
        F.sum("sold").over(to_date).alias("sold_to_date"), money(F.sum("_units").over(to_date)).alias("gross_to_date"),
        money(F.col("_units") - before).alias("gross_change"),
    )


def ingest_report(said: DataFrame) -> DataFrame:
    """What each run brought, from the log's record of all runs.

    Per run, table mode and show date: rows loaded and counted live, variants
    among the live rows, sessions new to the log and known to it, and the
    tickets that the run added to them (fewer than before count as negative).
    """
    key = ["run_id", "table_mode", "show_date"]
    rows = said.groupBy(*key).agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_if("live").alias("live_rows"),
        F.count_distinct(F.when(F.col("live"), F.col("variant_key"))).alias("variants"),
    )
    sessions = said.groupBy(*key, "source", "session_key").agg(
        F.max_by("sold", "_order").alias("sold"), F.max("_order").alias("_order")
    )
    before = F.lag(F.struct("sold")).over(Window.partitionBy(*SESSION_KEY).orderBy("_order"))
    changes = sessions.withColumn("_before", before).groupBy(*key).agg(
        F.count_if(F.col("_before").isNull()).alias("new_sessions"),
        F.count_if(F.col("_before").isNotNull()).alias("known_sessions"),
        F.sum(F.col("sold") - F.coalesce(F.col("_before.sold"), F.lit(0))).alias("sold_change"),
    )
    return rows.join(changes, key).select(
        "run_id", F.col("table_mode").alias("mode"), F.col("show_date").alias("date_for"), "loaded_rows", "live_rows",
        "variants", "new_sessions", "known_sessions", "sold_change",
    )
