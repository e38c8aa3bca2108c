"""Venue registry jobs against plain-Python versions of the refresh rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from pyspark.sql import functions as F

from marquee.operators import venues
from marquee.plans import venues as plans
from marquee.sources import payloads
from marquee.sources.tables import read_table

FIELDS = ("venue_name", "venue_address", "city", "state", "region_code", "sub_region_code", "latitude", "longitude",
          "available_formats")


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def registry(spark, folder):
    best = {}
    for r in read_table(spark, folder, "registry_records").collect():
        if r["venue_code"] not in best or r["file_no"] > best[r["venue_code"]]["file_no"]:
            best[r["venue_code"]] = r.asDict()
    return best


def crawl(spark, folder, run_id, slugs=None):
    """Venues found by a crawl, as input for the refresh rules."""
    cities = None if slugs is None else spark.createDataFrame([(x,) for x in sorted(slugs)], "region_slug string")
    return {r["venue_code"]: r.asDict() for r in plans.discovered(spark, folder, run_id, cities).collect()}


def latest(spark, folder):
    return max(r["run_id"] for r in read_table(spark, folder, "catalog_payloads").collect())


def refresh_parts(spark, folder):
    run_id = latest(spark, folder)
    as_of = dt.datetime.strptime(run_id.rsplit("-", 1)[-1], "%Y%m%d").date()
    reg = registry(spark, folder)
    found = crawl(spark, folder, run_id)
    absent = set(reg) - set(found)
    since = (as_of - dt.timedelta(days=21)).strftime("%Y%m%d")
    shown = {r["venue"] for r in read_table(spark, folder, "show_rows").collect()
             if r["source"] == "BMS" and r["date_code"] and len(r["date_code"]) == 8 and r["date_code"] >= since}
    active = {reg[c]["venue_name"] for c in absent if reg[c]["venue_name"] and reg[c]["venue_name"] in shown}
    cutoff = (as_of - dt.timedelta(days=21)).isoformat()
    prunable = {c for c in absent
                if (not reg[c]["first_tracked"] or reg[c]["first_tracked"] < cutoff) and reg[c]["venue_name"] not in active}
    return run_id, as_of, reg, found, absent, active, prunable


def test_catalog_venues(spark):
    """Made-up crawl answers: the last record of a code wins, and gaps take the crawled city's name and state."""
    north = '''{"cinemas": {"BookMyShow": {"aiVN": {"venues": [
        {"VenueCode": "AA01", "VenueName": "Old Rex", "City": "Pune", "State": "Maharashtra"},
        {"VenueCode": "", "VenueName": "No code"},
        {"VenueCode": "BB02", "VenueName": "Lux: Mall", "City": "", "VenueLatitude": 17.5, "VenueLongitude": "78.1",
         "RegionCode": "HYD", "SubRegionCode": "HY", "VenueAddress": "1 Road", "AvailableFormats": "2D,3D"}]}}}}'''
    south = '{"cinemas": {"BookMyShow": {"aiVN": {"venues": [{"VenueCode": "AA01", "VenueName": "New Rex"}]}}}}'
    landed = spark.createDataFrame(
        [(1, "r", "hyd", 200, north), (2, "r", "che", 200, south), (3, "r", "che", 200, "{}"), (4, "r", "che", 500, north),
         (5, "r", "che", 200, south + " x")],
        "payload_id long, run_id string, city_slug string, http_status int, body string",
    ).withColumn("captured_at", F.lit("2026-11-02").cast("timestamp"))
    cities = spark.createDataFrame(
        [("hyd", "Hyderabad", "Telangana", "A"), ("che", "Chennai", "Tamil Nadu", "A"), ("che", "Other", "Other", "B")],
        "region_slug string, region_name string, state_name string, catalog string",
    )
    found = venues.catalog_venues(payloads.catalog_entries(payloads.parse_catalog_payloads(landed)), cities)
    assert sorted(tuple(r) for r in found.select("venue_code", *FIELDS).collect()) == [
        ("AA01", "New Rex", "", "Chennai", "Tamil Nadu", "", "", "0", "0", ""),
        ("BB02", "Lux: Mall", "1 Road", "Hyderabad", "Telangana", "HYD", "HY", "17.5", "78.1", "2D,3D"),
    ]


def test_target_cities_keep_every_record(spark):
    """Made-up catalog: one slug in both target states, under two names, and near misses."""
    rows = [("a", "One", "Telangana", "A"), ("a", "Two", "Telangana", "A"), ("a", None, "Andhra Pradesh", "A"),
            ("b", "B", "Telangana ", "A"), ("", "C", "Telangana", "A"), ("d", "D", "Telangana", "B"), ("a", "E", "Kerala", "A")]
    catalog = spark.createDataFrame(rows, "region_slug string, region_name string, state_name string, catalog string")
    assert {tuple(r) for r in venues.target_cities(catalog).collect()} == {r[:3] for r in rows[:3]}


def test_refresh_counts_add_up(spark, folder):
    _, _, reg, found, absent, _, prunable = refresh_parts(spark, folder)
    new = len(set(found) - set(reg))
    assert [tuple(r) for r in plans.refresh_counts(spark, folder).collect()] == [
        (new, len(absent), len(absent) - len(prunable), len(prunable))
    ]


def test_refresh_steps(spark, folder):
    run_id, as_of, reg, found, absent, active, prunable = refresh_parts(spark, folder)
    diff = Counter(tuple(r) for r in plans.venue_diff(spark, folder).collect())
    assert diff == Counter([(c, "new") for c in set(found) - set(reg)] + [(c, "absent") for c in absent])
    assert {r[0] for r in plans.recently_active_venues(spark, folder).collect()} == active
    assert sorted(r[0] for r in plans.prunable_venues(spark, folder).collect()) == sorted(prunable)

    expected = {c: {k: v for k, v in rec.items() if k != "file_no"} for c, rec in reg.items() if c not in prunable}
    for c in set(found) - set(reg):
        expected[c] = {**found[c], "first_tracked": as_of.isoformat()}
    refreshed = {r["venue_code"]: r.asDict() for r in plans.venue_registry_refresh(spark, folder).collect()}
    assert refreshed == expected

    buckets = {r["venue_code"]: r["bucket"] for r in plans.registry_export(spark, folder).collect()}
    assert buckets == {c: i % 8 + 1 for i, c in enumerate(sorted(expected))}

    def coordinate(v):
        try:
            return float(v.strip())
        except (ValueError, AttributeError):
            return 0.0

    table = {r["venue_code"]: tuple(r)[1:] for r in plans.venue_table_sync(spark, folder).collect()}
    midnight = dt.datetime(as_of.year, as_of.month, as_of.day)
    assert table == {
        c: (rec["venue_name"], rec["city"], rec["state"],
            rec["venue_name"].split(":", 1)[0].strip() if ":" in rec["venue_name"] else "",
            coordinate(rec["latitude"]), coordinate(rec["longitude"]), midnight)
        for c, rec in expected.items()
    }


def test_regional_recovery(spark, folder):
    run_id = latest(spark, folder)
    as_of = dt.datetime.strptime(run_id.rsplit("-", 1)[-1], "%Y%m%d").date()
    slugs = {r["region_slug"] for r in read_table(spark, folder, "city_catalog").collect()
             if r["catalog"] == "A" and r["state_name"] in ("Andhra Pradesh", "Telangana") and r["region_slug"]}
    reg = registry(spark, folder)
    found = crawl(spark, folder, run_id, slugs)
    expected = {c: {k: v for k, v in rec.items() if k != "file_no"} for c, rec in reg.items()}
    for c in set(found) - set(reg):
        expected[c] = {**found[c], "first_tracked": as_of.isoformat()}
    got = {r["venue_code"]: r.asDict() for r in plans.regional_registry_recovery(spark, folder).collect()}
    assert got == expected


def test_venue_history(spark):
    """Made-up crawls of a renamed cinema, one that gets its address later, and one that was away."""

    def entry(code, name, address="1 Quay", city="Port", state="Coast"):
        return {"VenueCode": code, "VenueName": name, "VenueAddress": address, "City": city, "State": state}

    crawls = {
        "venues-20261101": [entry("A", "Old"), entry("B", "Bee", None), entry("", "No code"), entry("C", "Sea")],
        "venues-20261108": [entry("A", "Stale"), entry("A", "New"), entry("B", "Bee", "2 Quay")],
        "venues-20261115": [entry("A", "", city=None), entry("B", "Bee", ""), entry("C", "Sea")],
        "venues-20261122": [entry("A", "Old"), entry("B", "Bee", "3 Quay")],
    }
    rows = [(i, run, 200, "port", json.dumps({"cinemas": {"BookMyShow": {"aiVN": {"venues": found}}}}), None)
            for i, (run, found) in enumerate(crawls.items())]
    rows.append((9, "venues-20261122", 500, "port", "error", None))
    landed = spark.createDataFrame(
        rows, "payload_id long, run_id string, http_status int, city_slug string, body string, captured_at timestamp"
    )
    history = venues.venue_history(payloads.catalog_entries(payloads.parse_catalog_payloads(landed)))

    def day(number):
        return number and dt.date(2026, 11, number)

    place = ("Port", "Coast")
    assert sorted(map(tuple, history.collect()), key=lambda r: r[:2]) == [
        ("A", day(1), day(8), day(1), "Old", "1 Quay", *place),
        ("A", day(8), day(22), day(15), "New", "1 Quay", *place),
        ("A", day(22), None, day(22), "Old", "1 Quay", *place),
        ("B", day(1), day(22), day(15), "Bee", "2 Quay", *place),
        ("B", day(22), None, day(22), "Bee", "3 Quay", *place),
        ("C", day(1), None, day(15), "Sea", "1 Quay", *place),
    ]


def test_venue_history_job(spark, folder):
    history = plans.venue_history(spark, folder)
    coded = payloads.catalog_entries(payloads.parse_catalog_payloads(read_table(spark, folder, "catalog_payloads")))
    codes = coded.where("_v.VenueCode != ''").select("_v.VenueCode").distinct().count()
    assert history.select("venue_code", "valid_from").distinct().count() == history.count() >= codes
    assert history.where("valid_to is null").count() == codes
    assert history.where("last_listed < valid_from or last_listed >= valid_to").count() == 0
