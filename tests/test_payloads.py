"""Payload jobs on made-up bodies with their rows written out, and statuses against plain JSON parsing."""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from marquee.sinks.warehouse import Warehouse
from marquee.sources import payloads, tables


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def venue_body(*events, **changes) -> str:
    """A made-up venue-feed response. ``events``: (title, [(format, language, [showtime])])."""
    detail = {
        "Venues": {"VenueName": "Rex", "VenueAdd": "1 Road", "VenueCompName": "Rex Chain"} | changes,
        "Event": [{"EventTitle": title, "ChildEvents": [
            {"EventDimension": form, "EventLanguage": language, "ShowTimes": times} for form, language, times in children
        ]} for title, children in events],
    }
    return json.dumps({"ShowDetails": [detail, {"Venues": {"VenueName": "Stale"}, "Event": detail["Event"]}]})


def showtime(time, session, *tiers, date="20261102", **more):
    return {"ShowTime": time, "SessionId": session, "ShowDateCode": date, "Attributes": "Audi 1", "Categories": [
        dict(zip(("MaxSeats", "SeatsAvail", "CurPrice"), tier)) for tier in tiers]} | more


def venue_table(spark, *bodies, code="AA01"):
    rows = [(i + 1, "run", code, "20261102", 200, b) for i, b in enumerate(bodies)]
    at = F.lit("2026-11-02 10:00:00").cast("timestamp")
    return spark.createDataFrame(
        rows, "payload_id long, run_id string, venue_code string, date_code string, http_status int, body string"
    ).withColumns({"captured_at": at, "landed_at": at})


def page_table(spark, *bodies):
    rows = [(i + 1, "run", "m1", "pune", "20261102", status, b) for i, (status, b) in enumerate(bodies)]
    at = F.lit("2026-11-02 10:00:00").cast("timestamp")
    return spark.createDataFrame(
        rows,
        "payload_id long, run_id string, movie_id string, city_slug string, date_code string, http_status int, body string",
    ).withColumns({"captured_at": at, "landed_at": at})


# Made-up bodies and the status of a 200 response that holds them.
BODIES = [
    ('{"ShowDetails": []}', "ok", "ok"), ('  {"ShowDetails": {}}\n', "ok", "ok"), ('{"ShowDetails": []} trailing', "bad_body", "bad_body"),
    ("{'ShowDetails': []}", "bad_body", "bad_body"), ('{"a": 1}{"b": 2}', "bad_body", "bad_body"), ('{"a": 1}] x', "bad_body", "bad_body"),
    ('{"a": 1, "a": 2}', "ok", "ok"), ('{"ShowDetails": [', "bad_body", "bad_body"), ("[{}]", "bad_body", "bad_body"), ("", "bad_body", "bad_body"),
    ('<p><script id="__NEXT_DATA__" type="application/json">{"props": 1}</script>', "bad_body", "ok"),
    ('<p><script id="__NEXT_DATA__" type="application/json">{"props": </script>', "bad_body", "bad_body"),
    ("<p>no script</p>", "bad_body", "bad_body"),
]


def test_status_depends_on_validity_alone(spark):
    bodies = [b for b, _, _ in BODIES]
    venue = payloads.parse_venue_payloads(venue_table(spark, *bodies)).orderBy("payload_id").collect()
    assert [r.status for r in venue] == [s for _, s, _ in BODIES]
    pages = page_table(spark, *[(200, b) for b in bodies], (404, "{}"), (503, "{}"))
    movie = payloads.parse_movie_pages(pages).orderBy("payload_id").collect()
    assert [r.status for r in movie] == [*[s for _, _, s in BODIES], "not_found", "http_error"]


def page_body(movie, *cinemas, script=False) -> str:
    """A made-up movie-feed page. ``cinemas``: (data, [(start, session id, [tier])])."""
    entry = {"meta": {"movie": movie}, "arrangedSessions": [
        {"data": data, "sessions": [
            {"showTime": start, "sid": sid, "audi": None, "areas": [dict(zip(("sTotal", "sAvail", "price"), t)) for t in tiers]}
            for start, sid, tiers in sessions]} for data, sessions in cinemas]}
    text = json.dumps({"props": {"pageProps": {"data": {"serverState": {"movieSessions": {"z": entry, "a": {}}}}}}})
    return f'<html><script id="__NEXT_DATA__" type="application/json">{text}</script></html>' if script else text


class _RowsOnly(Warehouse):
    """A warehouse whose merges take no changes that are still to be parsed."""

    def merge(self, table, changes, *args, **kwargs):
        assert "from_json" not in plan_of(changes)
        super().merge(table, changes, *args, **kwargs)


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_more_text_is_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "BYTES_A_TASK", 1000)
    short, long = (
        spark.range(0, 100, 1, 1).select(F.col("id").alias("payload_id"), F.repeat(F.lit("é"), n).alias("body")) for n in (1, 5000)
    )
    assert tables.spread(long).rdd.getNumPartitions() == 1000
    assert tables.spread(short).rdd.getNumPartitions() < 1000
    assert tables.spread(short.limit(0)).count() == 0


def test_embedded_page_data(spark):
    """Pages made up for this test: the first closed script counts, whatever stands around or inside it."""
    start, end = payloads.PAGE_DATA_START, payloads.PAGE_DATA_END
    pages = {
        f"é{end}{start}{{1}}{end} {start}2{end}": "{1}", f"{start}a\n{start}b{end}{end}": f"a\n{start}b",
        f"{start}{end}{start}2{end}": None, f"{end}{start}open": None, "no data": None, "": None, f"日本{start}語{end}": "語",
    }
    rows = spark.createDataFrame([*((p,) for p in pages), (None,)], "page string")
    found = {r.page: r.text for r in rows.select("page", payloads.embedded_page_data(F.col("page")).alias("text")).collect()}
    assert found == {**pages, None: None}
