"""Stored tables of the ingest jobs against a run-by-run replay in plain Python.

The replay applies the per-run summaries (checked separately against SQL)
one run at a time in capture order, exactly as the tables' update rules
say, and the jobs' final tables must equal it.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from marquee.plans import ingest, summaries
from marquee.sources.tables import capture_runs
from tests.compare import _norm

IST = dt.timedelta(hours=5, minutes=30)
MEASURES = ("shows", "gross", "sold", "total_seats", "venues", "fastfilling", "housefull", "occupancy", "cities",
            "nett_cr_est")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def norm_rows(rows):
    return Counter(tuple(_norm(v, 6) for v in r) for r in rows)


@pytest.fixture(scope="module")
def runs(spark, folder):
    return {r["run_id"]: r.asDict() for r in capture_runs(spark, folder).collect()}


def ordered_runs(runs, feed=None, mode=None):
    rank = {"venue_feed": 0, "movie_feed": 1}
    picked = [r for r in runs.values() if (feed is None or r["feed"] == feed) and (mode is None or r["mode"] == mode)]
    return sorted(picked, key=lambda r: (r["as_of"], rank[r["feed"]], r["run_id"]))


def table_mode(row, run):
    if row["source"] == "BMS":
        return run["mode"]
    today = (run["as_of"].astimezone(dt.timezone.utc).replace(tzinfo=None) + IST).date()
    return "daily" if row["date_for"] == today else "advance"


@pytest.fixture(scope="module")
def variant_rows(spark, folder):
    rows = summaries.variant_summary(spark, folder).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], []).append(r.asDict())
    return by_run


def replay_current(runs, variant_rows, feed, keyed_by_date, source, mode_wanted):
    table = {}
    for run in ordered_runs(runs, feed):
        for row in sorted(variant_rows.get(run["run_id"], []), key=lambda r: r["date_for"]):
            if row["source"] != source or table_mode(row, run) != mode_wanted:
                continue
            key = (row["variant_key"], row["date_for"]) if keyed_by_date else row["variant_key"]
            table[key] = (mode_wanted, row["variant_key"], row["date_for"], *[row[m] for m in MEASURES], run["as_of"])
    return list(table.values())


def test_venue_feed_daily_ingest(spark, folder, runs, variant_rows):
    expected = [r[1:] for r in replay_current(runs, {k: v for k, v in variant_rows.items() if runs.get(k, {}).get("mode") == "daily"},
                                                "venue_feed", False, "BMS", "daily")]
    assert norm_rows(ingest.venue_feed_daily_ingest(spark, folder).collect()) == norm_rows(expected)


def test_venue_feed_advance_ingest(spark, folder, runs, variant_rows):
    advance = {k: v for k, v in variant_rows.items() if runs.get(k, {}).get("mode") == "advance"}
    expected = [r[1:] for r in replay_current(runs, advance, "venue_feed", True, "BMS", "advance")]
    assert norm_rows(ingest.venue_feed_advance_ingest(spark, folder).collect()) == norm_rows(expected)


def test_movie_feed_ingest(spark, folder, runs, variant_rows):
    expected = (replay_current(runs, variant_rows, "movie_feed", False, "District", "daily")
                + replay_current(runs, variant_rows, "movie_feed", True, "District", "advance"))
    assert norm_rows(ingest.movie_feed_ingest(spark, folder).collect()) == norm_rows(expected)


def test_snapshot_history_append(spark, folder, runs, variant_rows):
    expected = []
    for run_id, rows in variant_rows.items():
        if run_id not in runs:
            continue
        run = runs[run_id]
        for r in rows:
            expected.append((r["source"], table_mode(r, run), r["variant_key"], r["date_for"], run["as_of"], r["shows"],
                             r["gross"], r["sold"], r["total_seats"], r["occupancy"], r["nett_cr_est"]))
    assert norm_rows(ingest.snapshot_history_append(spark, folder).collect()) == norm_rows(expected)


def test_city_table_merge(spark, folder, runs):
    rows = summaries.city_summary(spark, folder).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], []).append(r.asDict())
    table = {}
    for run in ordered_runs(runs):
        for r in by_run.get(run["run_id"], []):
            mode = table_mode(r, run)
            table[(r["source"], mode, r["variant_key"], r["date_for"], r["city"])] = (
                r["source"], mode, r["variant_key"], r["date_for"], r["city"], r["state"], r["region"], r["shows"],
                r["gross"], r["sold"], r["total_seats"], r["venues"], r["fastfilling"], r["housefull"], r["occupancy"])
    assert norm_rows(ingest.city_table_merge(spark, folder).collect()) == norm_rows(table.values())


def test_chain_table_merge(spark, folder, runs):
    rows = summaries.chain_summary(spark, folder).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], []).append(r.asDict())
    table = {}
    for run in ordered_runs(runs):
        for r in by_run.get(run["run_id"], []):
            mode = table_mode(r, run)
            key = (r["source"], mode, r["variant_key"], r["date_for"], r["chain"])
            is_pic = table[key][5] if key in table else r["is_pic"]
            table[key] = (*key, is_pic, r["sold_adj"], r["gross_adj"], r["shows"], r["gross"], r["sold"],
                          r["total_seats"], r["venues"], r["fastfilling"], r["housefull"], r["occupancy"])
    assert norm_rows(ingest.chain_table_merge(spark, folder).collect()) == norm_rows(table.values())


def replay_log(runs, log_rows, feed, source):
    table = {}
    by_run = {}
    for r in log_rows:
        if r["source"] == source:
            by_run.setdefault(r["run_id"], []).append(r)
    for run in ordered_runs(runs, feed):
        for r in by_run.get(run["run_id"], []):
            key = (r["show_date"], r["session_key"])
            old = table.get(key)
            row = dict(r, first_seen_at=run["as_of"], last_updated_at=run["as_of"])
            if old is not None:
                row["first_seen_at"] = old["first_seen_at"]
                if source == "BMS":
                    row["variant_key"] = old["variant_key"]
            table[key] = row
    return table.values()


def run_variant_keys(runs, variant_rows):
    for run in ordered_runs(runs):
        yield run, sorted({r["variant_key"] for r in variant_rows.get(run["run_id"], [])})


def test_sales_pace(spark, folder, runs, variant_rows):
    series = {}
    for run_id, rows in variant_rows.items():
        if run_id not in runs:
            continue
        run = runs[run_id]
        for r in rows:
            key = (r["source"], table_mode(r, run), r["variant_key"], r["date_for"])
            series.setdefault(key, []).append((run["as_of"], run_id, r["sold"], r["gross"]))
    expected = []
    for key, points in series.items():
        points.sort()
        prev = None
        for at, _, sold, gross in points:
            if prev is None:
                expected.append((*key, at, sold, gross, None, None, None, None))
            else:
                hours = (at - prev[0]).total_seconds() / 3600
                added = sold - prev[2]
                expected.append((*key, at, sold, gross, prev[0], added, float(f"{gross - prev[3]:.2f}"),
                                 float(f"{added / hours:.2f}") if hours > 0 else None))
            prev = (at, None, sold, gross)
    assert norm_rows(summaries.sales_pace(spark, folder).collect()) == norm_rows(expected)
