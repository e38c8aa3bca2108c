"""Keyed merges and match-key claims against one-batch-at-a-time brute force.

Inputs are small random histories built here with a fixed seed.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from marquee.operators import merges
from marquee.operators.claims import settle_match_keys


def sequential_upsert(target: dict, batches: list[list[tuple]], update_idx: set[int]) -> dict:
    """Apply batches in order; within a batch the last row per key wins."""
    table = {k: list(v) for k, v in target.items()}
    for batch in batches:
        last = {}
        for key, values in batch:
            last[key] = values
        for key, values in last.items():
            if key in table:
                for i in update_idx:
                    table[key][i] = values[i]
            else:
                table[key] = list(values)
    return table


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_upsert_equals_sequential_batches(spark, seed):
    rng = random.Random(seed)
    keys = ["a", "b", "c", "d", "e"]
    target = {k: [rng.choice(["x", "y"]), rng.randint(0, 9), rng.randint(0, 9)] for k in keys[:3]}
    batches = []
    for _ in range(4):
        batch = []
        for _ in range(rng.randint(0, 6)):
            batch.append((rng.choice(keys), [rng.choice(["p", "q", None]), rng.choice([None, rng.randint(10, 99)]),
                                             rng.randint(10, 99)]))
        batches.append(batch)
    expected = sequential_upsert(target, batches, {1, 2})

    table = spark.createDataFrame([(k, *v) for k, v in target.items()], "k string, label string, n long, m long")
    for batch in batches:
        rows = [(k, *v, i) for i, (k, v) in enumerate(batch)]
        cdf = spark.createDataFrame(rows, "k string, label string, n long, m long, pos int")
        merged = merges.upsert(table, cdf, ["k"], ["n", "m"], ["pos"])
        table = spark.createDataFrame(merged.collect(), table.schema)
    got = {r["k"]: [r["label"], r["n"], r["m"]] for r in table.collect()}
    assert got == expected


def test_upsert_with_no_changes_keeps_target(spark):
    tdf = spark.createDataFrame([("a", "x", 1, 2)], "k string, label string, n long, m long")
    cdf = spark.createDataFrame([], "k string, label string, n long, m long, batch int")
    merged = merges.upsert(tdf, cdf, ["k"], ["n", "m"], ["batch"])
    assert [tuple(r) for r in merged.collect()] == [("a", "x", 1, 2)]


def test_keyed_merge_is_idempotent_and_order_free(spark):
    rows = [("a", dt.datetime(2026, 11, d), v) for d, v in ((3, 30), (1, 10), (2, 20))]
    df = spark.createDataFrame(rows, "k string, at timestamp, v long")
    staged = df.withColumns({merges.FIRST: merges.order_struct("at", tie=merges.CHANGE_TIE),
                             merges.LAST: merges.order_struct("at", tie=merges.CHANGE_TIE)})
    once = merges.keyed_merge(None, staged, ["k"], ["v"], keep=["at"])
    twice = merges.keyed_merge(once, staged, ["k"], ["v"], keep=["at"])
    for result in (once, twice):
        r = result.first()
        assert (r["at"], r["v"]) == (dt.datetime(2026, 11, 1), 30)


def sequential_claims(stored: dict, runs: list[list[tuple]]) -> dict:
    table = dict(stored)
    for proposals in runs:
        owners = {k: s for s, k in table.items() if k is not None}
        assigned = {}
        contenders = defaultdict(list)
        for slug, key, first_variant in proposals:
            if key is None:
                assigned[slug] = None
            elif key in owners:
                assigned[slug] = key if owners[key] == slug else None
            else:
                contenders[key].append((first_variant, slug))
        for key, claims in contenders.items():
            winner = min(claims)[1]
            for _, slug in claims:
                assigned[slug] = key if slug == winner else None
        table.update(assigned)
    return table


@pytest.mark.parametrize("seed", [11, 12, 13, 14])
def test_claims_equal_run_by_run_brute_force(spark, seed):
    rng = random.Random(seed)
    slugs = ["s1", "s2", "s3", "s4", "s5", "s6"]
    keys = ["k1", "k2", "k3", None]
    stored = {"s1": "k1", "s6": None, "s5": "k3"}
    runs = []
    for _ in range(6):
        picked = rng.sample(slugs, rng.randint(1, 5))
        runs.append([(s, rng.choice(keys), rng.choice(["A", "B", "C", "D"]) + s) for s in picked])
    expected = sequential_claims(stored, runs)

    base = dt.datetime(2026, 11, 2)
    proposal_rows = [
        (f"run{i}", base + dt.timedelta(hours=i), 0, slug, key, fv)
        for i, proposals in enumerate(runs) for slug, key, fv in proposals
    ]
    proposals = spark.createDataFrame(
        proposal_rows, "run_id string, as_of timestamp, feed_rank int, slug string, norm_key string, first_variant string"
    )
    stored_df = spark.createDataFrame(list(stored.items()), "slug string, norm_key string")
    got = {r["slug"]: r["norm_key"] for r in settle_match_keys(proposals, stored_df).collect()}
    proposed = {s for proposals_ in runs for s, _, _ in proposals_}
    assert got == {s: expected[s] for s in proposed}
    held = [k for s, k in expected.items() if k is not None]
    assert len(held) == len(set(held))


def test_log_rows_resolve_separator_collisions(spark):
    from marquee.operators.ingest import log_rows

    # Made-up staged rows: the first two build the same session key 'A|B|x|s|a'.
    rows = [
        ("r1", "BMS", dt.date(2026, 11, 5), "A|B", "x", "s", "a", 5, 10, "f1", 0),
        ("r1", "BMS", dt.date(2026, 11, 5), "A", "B|x", "s", "a", 7, 10, "f1", 1),
        ("r1", "BMS", dt.date(2026, 11, 5), "C", "y", "s", "a", 1, 10, "f1", 2),
        ("r2", "BMS", dt.date(2026, 11, 5), "A|B", "x", "s", "a", 9, 10, "f1", 0),
    ]
    df = spark.createDataFrame(rows, "run_id string, source string, date_for date, venue string, time string, "
                                     "session_id string, audi string, sold long, total_seats long, file_name string, "
                                     "pos int").withColumn("landed_at", F.current_timestamp())
    got = sorted((r["run_id"], r["session_key"], r["sold"]) for r in log_rows(df, "BMS").collect())
    assert got == [("r1", "A|B|x|s|a", 7), ("r1", "C|y|s|a", 1), ("r2", "A|B|x|s|a", 9)]
