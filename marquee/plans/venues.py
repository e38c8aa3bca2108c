"""Venue registry jobs over one catalog crawl.

A crawl is named ``venues-yyyyMMdd``; the jobs default to the latest crawl
in ``catalog_payloads`` and take its date as the job's ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import venues
from marquee.session import new_job_folder
from marquee.sinks.files import export_registry
from marquee.sinks.warehouse import Warehouse
from marquee.sources import payloads
from marquee.sources.files import read_registry_files
from marquee.sources.tables import read_table, show_rows


def latest_crawl(spark: SparkSession, folder: str) -> str:
    """Run id of the latest catalog crawl (ids sort by their date)."""
    row = read_table(spark, folder, "catalog_payloads", ["run_id"]).agg(F.max("run_id")).first()
    if row is None or row[0] is None:
        raise ValueError(f"no catalog crawl in {folder}")
    return row[0]


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return venues.registry_merge(read_table(spark, folder, "registry_records"))


def discovered(spark: SparkSession, folder: str, run_id: str, cities: DataFrame | None = None) -> DataFrame:
    """Venues of one crawl's ok payloads, optionally only those of ``cities`` (region_slug)."""
    crawl = read_table(spark, folder, "catalog_payloads").where(F.col("run_id") == run_id)
    if cities is not None:
        slugs = cities.select(F.col("region_slug").alias("city_slug")).distinct()
        crawl = crawl.join(slugs, "city_slug", "left_semi")
    entries = payloads.catalog_entries(payloads.parse_catalog_payloads(crawl))
    return venues.catalog_venues(entries, read_table(spark, folder, "city_catalog"))


def registry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One record per venue code across the registry files; the highest file wins."""
    return registry(spark, folder)


def catalog_venues(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Venues found by a catalog crawl (default: the latest), one record per code."""
    return discovered(spark, folder, run_id or latest_crawl(spark, folder))


def venue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history of every venue's name, address, city and state over all crawls."""
    entries = payloads.catalog_entries(payloads.parse_catalog_payloads(read_table(spark, folder, "catalog_payloads")))
    wh = Warehouse(spark, new_job_folder(spark, "venue-history"))
    wh.write("venue_history", venues.venue_history(entries))
    return wh.read("venue_history")


def _crawl(spark: SparkSession, folder: str, run_id: str | None) -> tuple[str, dt.date]:
    run_id = run_id or latest_crawl(spark, folder)
    return run_id, venues.crawl_date(run_id)


def venue_diff(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Codes new in the crawl and registry codes absent from it."""
    run_id, _ = _crawl(spark, folder, run_id)
    return venues.venue_diff(registry(spark, folder), discovered(spark, folder, run_id))


def _refresh_inputs(spark: SparkSession, folder: str, run_id: str | None):
    run_id, as_of = _crawl(spark, folder, run_id)
    reg = registry(spark, folder)
    found = discovered(spark, folder, run_id)
    diff = venues.venue_diff(reg, found)
    active = venues.recently_active_venues(reg, diff, show_rows(spark, folder), as_of)
    return as_of, reg, found, diff, active


def recently_active_venues(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Names of absent registry venues that still had venue-feed shows in the last 21 days."""
    _, _, _, _, active = _refresh_inputs(spark, folder, run_id)
    return active


def prunable_venues(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Absent registry codes past their grace period and without recent shows."""
    as_of, reg, _, diff, active = _refresh_inputs(spark, folder, run_id)
    return venues.prunable_venues(reg, diff, active, as_of)


def refreshed_registry(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The registry after a crawl: prunable codes removed, new codes added and stamped."""
    as_of, reg, found, diff, active = _refresh_inputs(spark, folder, run_id)
    prunable = venues.prunable_venues(reg, diff, active, as_of)
    return venues.refresh_registry(reg, found, prunable, as_of)


def publish_refresh(spark: SparkSession, folder: str, run_id: str | None = None, root: str | None = None) -> str:
    """Refresh the registry from a crawl and publish it; returns the folder written.

    Writes the registry files (``<root>/registry``, eight buckets of JSON
    objects keyed by venue code), overwrites the venues table from the
    registry as read back from those files (so codes no longer listed are
    deleted) and records the refresh counts (``<root>/refresh_counts``).
    """
    run_id, as_of = _crawl(spark, folder, run_id)
    root = root or new_job_folder(spark, "venues")
    _, reg, found, diff, active = _refresh_inputs(spark, folder, run_id)
    # The registry-sized inputs feed three outputs; checkpoint them once so
    # the crawl is parsed and the show rows are scanned only once.
    reg, found = reg.checkpoint(eager=True), found.checkpoint(eager=True)
    diff = venues.venue_diff(reg, found).checkpoint(eager=True)
    active = venues.recently_active_venues(reg, diff, show_rows(spark, folder), as_of)
    prunable = venues.prunable_venues(reg, diff, active, as_of).checkpoint(eager=True)
    refreshed = venues.refresh_registry(reg, found, prunable, as_of)
    export_registry(venues.registry_buckets(refreshed), f"{root}/registry")
    wh = Warehouse(spark, root)
    published = read_registry_files(spark, f"{root}/registry")
    wh.write("venues", venues.venue_rows(published, as_of), reads_table=False)
    wh.write("refresh_counts", venues.refresh_counts(diff, prunable), reads_table=False)
    return root


def venue_registry_refresh(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Refresh and publish the registry; the registry as read back from the written files."""
    root = publish_refresh(spark, folder, run_id)
    return read_registry_files(spark, f"{root}/registry")


def refresh_counts(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Counts of new, absent, protected (absent but kept) and pruned codes of a published refresh."""
    root = publish_refresh(spark, folder, run_id)
    return Warehouse(spark, root).rows("refresh_counts")


def target_cities(spark: SparkSession, folder: str, states: Sequence[str] = venues.TARGET_STATES) -> DataFrame:
    """Venue-feed catalog cities of the target states."""
    return venues.target_cities(read_table(spark, folder, "city_catalog"), states)


def recovered_registry(
    spark: SparkSession, folder: str, run_id: str | None = None, states: Sequence[str] = venues.TARGET_STATES
) -> DataFrame:
    """The registry plus venues of the target states' cities found by a crawl; nothing removed."""
    run_id, as_of = _crawl(spark, folder, run_id)
    cities = target_cities(spark, folder, states)
    found = discovered(spark, folder, run_id, cities)
    return venues.recover_registry(registry(spark, folder), found, as_of)


def publish_recovery(
    spark: SparkSession, folder: str, run_id: str | None = None, states: Sequence[str] = venues.TARGET_STATES,
    root: str | None = None,
) -> str:
    """Recover the target states' venues from a crawl and publish the registry and venues table."""
    run_id, as_of = _crawl(spark, folder, run_id)
    root = root or new_job_folder(spark, "venues")
    export_registry(venues.registry_buckets(recovered_registry(spark, folder, run_id, states)), f"{root}/registry")
    published = read_registry_files(spark, f"{root}/registry")
    Warehouse(spark, root).write("venues", venues.venue_rows(published, as_of), reads_table=False)
    return root


def regional_registry_recovery(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Recover and publish; the registry as read back from the written files."""
    root = publish_recovery(spark, folder, run_id)
    return read_registry_files(spark, f"{root}/registry")


def venue_table_sync(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The venues table as overwritten from the refreshed registry."""
    root = publish_refresh(spark, folder, run_id)
    return Warehouse(spark, root).rows("venues")


def registry_export(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Bucket (1 to 8) of every code of the refreshed registry, dealt in code order, as written."""
    root = publish_refresh(spark, folder, run_id)
    lines = spark.read.text(f"{root}/registry")
    keys = lines.select(
        F.explode(F.json_object_keys("value")).alias("venue_code"), F.col("bucket").cast("int").alias("bucket")
    )
    return keys
