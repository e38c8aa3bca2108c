"""Identity, coverage and rollup queries against plain-Python versions."""

from __future__ import annotations

from collections import Counter

from marquee.plans import  summaries
from marquee.sources.tables import read_table
from tests.compare import _norm


def norm(rows):
    return Counter(tuple(_norm(v, 6) for v in r) for r in rows)


def bms_movies(spark, folder):
    return {r["movie"] for r in read_table(spark, folder, "show_rows").collect()
            if r["source"] == "BMS" and r["movie"] is not None}


def test_nested_summary_lists_match_breakdowns(spark, sf001):
    nested = summaries.nested_summary(spark, sf001).collect()
    cities = Counter(tuple(_norm(v, 6) for v in r) for r in summaries.city_summary(spark, sf001).collect())
    flat = Counter()
    for r in nested:
        for d in r["details"]:
            flat[tuple(_norm(v, 6) for v in (r["run_id"], r["source"], r["date_for"], r["variant_key"], d["city"],
                                                d["state"], d["region"], d["shows"], d["gross"], d["sold"],
                                                d["total_seats"], d["venues"], d["fastfilling"], d["housefull"],
                                                d["occupancy"]))] += 1
        assert sum(c["shows"] for c in r["chain_details"]) == r["shows"]
        assert len({c["chain"] for c in r["chain_details"]}) == len(r["chain_details"])
    assert flat == cities


def test_nested_lists_are_in_first_seen_order(spark, sf001):
    first = {}
    for r in summaries.prepared(spark, sf001).collect():
        key = (r["run_id"], r["source"], r["date_for"], r["variant_key"])
        seen = (r["movie"], r["city"], r["venue"], r["time"], r["file_name"], r["pos"])
        for kind in ("city", "chain"):
            k = (key, kind, r[kind])
            first[k] = min(first.get(k, seen), seen)
    for r in summaries.nested_summary(spark, sf001).collect():
        key = (r["run_id"], r["source"], r["date_for"], r["variant_key"])
        cities = [d["city"] for d in r["details"]]
        chains = [c["chain"] for c in r["chain_details"]]
        assert cities == sorted(cities, key=lambda c: first[(key, "city", c)])
        assert chains == sorted(chains, key=lambda c: first[(key, "chain", c)])
