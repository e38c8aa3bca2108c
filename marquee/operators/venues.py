"""Venue registry: merge, catalog extraction, diff, pruning and refresh.

The registry is the list of tracked venues (one record per venue code) kept
in numbered files. A weekly catalog crawl adds new venues; venues absent
from the crawl are pruned once they are past a grace period and have had no
venue-feed shows recently. Existing records are never updated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import calendar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import utrim
from marquee.operators.ranking import rank_within
from marquee.operators.shows import keep_one

REGISTRY_COLUMNS = (
    "venue_code", "venue_name", "venue_address", "city", "state", "region_code", "sub_region_code",
    "latitude", "longitude", "available_formats", "first_tracked",
)
CATALOG_COLUMNS = REGISTRY_COLUMNS[:-1]

# Days a newly tracked venue is protected from pruning, and the window of
# recent shows that keeps an absent venue.
GRACE_DAYS = 21
ACTIVE_DAYS = 21

# States whose venues a regional recovery adds.
TARGET_STATES = ("Andhra Pradesh", "Telangana")

# Number of registry files.
REGISTRY_FILES = 8


def crawl_date(run_id: str) -> dt.date:
    """Date of a catalog crawl from its run id ``venues-yyyyMMdd``."""
    return dt.datetime.strptime(run_id.rsplit("-", 1)[-1], "%Y%m%d").date()


def registry_merge(records: DataFrame) -> DataFrame:
    """One record per venue code; the highest file number wins the whole record."""
    return keep_one(records, ["venue_code"], ["file_no"], last=True).select(*REGISTRY_COLUMNS)


def catalog_city_names(city_catalog: DataFrame) -> DataFrame:
    """Name and state of each venue-feed catalog city slug."""
    a = city_catalog.where(F.col("catalog") == "A")
    return a.groupBy("region_slug").agg(
        F.max("region_name").alias("_city_name"), F.max("state_name").alias("_state_name")
    )


def catalog_venues(entries: DataFrame, city_catalog: DataFrame) -> DataFrame:
    """Venues of catalog entries, one record per code; the last entry wins.

    Entries without a code are skipped. City and state fall back to the
    crawled city's catalog name and state; missing coordinates read '0'.
    """
    v = F.col("_v")
    coded = entries.where(v["VenueCode"].isNotNull() & (v["VenueCode"] != ""))
    named = coded.join(catalog_city_names(city_catalog), coded["city_slug"] == F.col("region_slug"), "left")

    def fallback(field: str, default: str) -> Column:
        return F.when(v[field].isNull() | (v[field] == ""), F.col(default)).otherwise(v[field])

    records = named.select(
        "payload_id", "entry_pos",
        v["VenueCode"].alias("venue_code"),
        F.coalesce(v["VenueName"], F.lit("")).alias("venue_name"),
        F.coalesce(v["VenueAddress"], F.lit("")).alias("venue_address"),
        fallback("City", "_city_name").alias("city"),
        fallback("State", "_state_name").alias("state"),
        F.coalesce(v["RegionCode"], F.lit("")).alias("region_code"),
        F.coalesce(v["SubRegionCode"], F.lit("")).alias("sub_region_code"),
        F.coalesce(v["VenueLatitude"], F.lit("0")).alias("latitude"),
        F.coalesce(v["VenueLongitude"], F.lit("0")).alias("longitude"),
        F.coalesce(v["AvailableFormats"], F.lit("")).alias("available_formats"),
    )
    return keep_one(records, ["venue_code"], ["payload_id", "entry_pos"], last=True).select(*CATALOG_COLUMNS)


def venue_diff(registry: DataFrame, discovered: DataFrame) -> DataFrame:
    """Codes new in the crawl ('new') and registry codes missing from it ('absent')."""
    codes_r = registry.select("venue_code").distinct()
    codes_d = discovered.select("venue_code").distinct()
    new = codes_d.join(codes_r, "venue_code", "left_anti").withColumn("change", F.lit("new"))
    absent = codes_r.join(codes_d, "venue_code", "left_anti").withColumn("change", F.lit("absent"))
    return new.unionByName(absent)


def recently_active_venues(
    registry: DataFrame, diff: DataFrame, show_rows: DataFrame, as_of: dt.date, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Names of absent registry venues with a venue-feed show on or after ``as_of - days``.

    Future show dates count; names compare exactly.
    """
    since = as_of - dt.timedelta(days=days)
    absent = registry.join(diff.where(F.col("change") == "absent"), "venue_code", "left_semi")
    names = absent.select("venue_name").where(F.col("venue_name") != "").distinct()
    recent = show_rows.where(
        (F.col("source") == "BMS") & (F.col("date_code") >= since.strftime("%Y%m%d"))
    ).select(F.col("venue").alias("venue_name"))
    # The names (registry-sized) are broadcast to the fact rows; the distinct
    # names that remain are aggregated map-side, so a busy venue never piles
    # its rows into one task.
    return recent.join(names, "venue_name", "left_semi").distinct()


def prunable_venues(
    registry: DataFrame, diff: DataFrame, active_names: DataFrame, as_of: dt.date, days: int = GRACE_DAYS
) -> DataFrame:
    """Absent codes past their grace period (or never stamped) and without recent shows."""
    cutoff = (as_of - dt.timedelta(days=days)).isoformat()
    absent = registry.join(diff.where(F.col("change") == "absent"), "venue_code", "left_semi")
    stamp = F.col("first_tracked")
    outside_grace = stamp.isNull() | (stamp == "") | (stamp < F.lit(cutoff))
    silent = absent.where(outside_grace).join(active_names, "venue_name", "left_anti")
    return silent.select("venue_code").distinct()


def stamp_new(discovered: DataFrame, registry: DataFrame, as_of: dt.date) -> DataFrame:
    """Discovered venues not yet in the registry, stamped as first tracked on ``as_of``."""
    new = discovered.join(registry.select("venue_code"), "venue_code", "left_anti")
    return new.withColumn("first_tracked", F.lit(as_of.isoformat())).select(*REGISTRY_COLUMNS)


def refresh_registry(registry: DataFrame, discovered: DataFrame, prunable: DataFrame, as_of: dt.date) -> DataFrame:
    """Registry minus prunable codes plus newly discovered venues; kept records unchanged."""
    kept = registry.join(prunable, "venue_code", "left_anti")
    return kept.unionByName(stamp_new(discovered, registry, as_of))


def recover_registry(registry: DataFrame, discovered: DataFrame, as_of: dt.date) -> DataFrame:
    """Registry plus newly discovered venues; nothing is removed or updated."""
    return registry.unionByName(stamp_new(discovered, registry, as_of))


def target_cities(city_catalog: DataFrame, states: Sequence[str] = TARGET_STATES) -> DataFrame:
    """Venue-feed catalog records of the given states (exact text). A slug may have several."""
    return city_catalog.where(
        (F.col("catalog") == "A")
        & F.col("state_name").isin(*states)
        & F.col("region_slug").isNotNull()
        & (F.col("region_slug") != "")
    ).select("region_slug", "region_name", "state_name")


def venue_rows(registry: DataFrame, as_of: dt.date) -> DataFrame:
    """The venues table: chain from the name's text before ':', numeric coordinates."""
    name = F.col("venue_name")
    chain = F.when(name.contains(":"), utrim(F.substring_index(name, ":", 1))).otherwise(F.lit(""))

    def coordinate(c: str) -> Column:
        return F.coalesce(utrim(F.col(c)).try_cast("double"), F.lit(0.0))

    midnight_utc = F.timestamp_seconds(F.lit(calendar.timegm(as_of.timetuple())))
    return registry.select(
        "venue_code", "venue_name", "city", "state", chain.alias("chain"),
        coordinate("latitude").alias("latitude"), coordinate("longitude").alias("longitude"),
        midnight_utc.alias("last_updated"),
    )


def registry_buckets(registry: DataFrame, files: int = REGISTRY_FILES) -> DataFrame:
    """Deal codes in code-point order round-robin into files 1..``files``."""
    ranked = rank_within(registry, [], ["venue_code"], rank_col="_position")
    return ranked.withColumn("bucket", (((F.col("_position") - 1) % files) + 1).cast("int")).drop("_position")


def refresh_counts(diff: DataFrame, prunable: DataFrame) -> DataFrame:
    """One row: codes new, absent, protected (absent but kept) and pruned in a refresh."""
    changes = diff.select("change").unionByName(prunable.select(F.lit("pruned").alias("change")))
    counts = changes.agg(
        F.count_if(F.col("change") == "new").alias("new"),
        F.count_if(F.col("change") == "absent").alias("absent"),
        F.count_if(F.col("change") == "pruned").alias("pruned"),
    )
    return counts.select("new", "absent", (F.col("absent") - F.col("pruned")).alias("protected"), "pruned")


def venue_history(entries: DataFrame) -> DataFrame:
    """Periods in which a venue kept its name, address, city and state, over all catalog crawls.

    A period begins with the venue's first listing and whenever a known value
    changes. Where a crawl leaves a value empty, the last known one holds; one
    that becomes known for the first time begins no period, and a crawl
    without the venue ends none. ``last_listed`` is the last crawl that lists
    the venue in the period; ``valid_to`` is null in the current one.
    """
    v = F.col("_v")
    fields = {"venue_name": "VenueName", "venue_address": "VenueAddress", "city": "City", "state": "State"}
    listed = entries.where(v["VenueCode"] != "").select(
        v["VenueCode"].alias("venue_code"), F.to_date(F.right("run_id", F.lit(8)), "yyyyMMdd").alias("crawled"), "payload_id", "entry_pos",
        *(F.nullif(v[field], F.lit("")).alias(name) for name, field in fields.items()),
    )
    listed = keep_one(listed, ["venue_code", "crawled"], ["payload_id", "entry_pos"], last=True)
    crawls = Window.partitionBy("venue_code").orderBy("crawled")
    known = listed.select("venue_code", "crawled", *(F.last(name, ignorenulls=True).over(crawls).alias(name) for name in fields))
    changed = F.greatest(*(F.coalesce(F.col(name) != F.lag(name).over(crawls), F.lit(False)).cast("int") for name in fields))
    periods = known.withColumn("changed", changed).withColumn("period", F.sum("changed").over(crawls)).groupBy("venue_code", "period").agg(
        F.min("crawled").alias("valid_from"), F.max("crawled").alias("last_listed"),
        *(F.max_by(name, "crawled").alias(name) for name in fields),
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("venue_code").orderBy("valid_from"))
    return periods.select("venue_code", "valid_from", next_start.alias("valid_to"), "last_listed", *fields)
