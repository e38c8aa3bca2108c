"""Unique matching keys of the movies table across many runs.

Runs are applied in order; in each run every movie slug proposes a matching
key. The slug that currently holds a key keeps it; a key nobody holds goes
to the proposing slug with the smallest first variant key; every other
proposer gets null. A slug that proposes another key (or none) gives up the
key it held.

Claims on different keys are independent except for that release, so the
whole history is processed grouped by key: each group sees its own claims
in run order plus a release event whenever a slug moves away from it. One
group holds the claims on one title, bounded by runs times the slugs that
share it, never by the landed show rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import ship_package

ORDER = ("as_of", "feed_rank", "run_id")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("norm_key", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("feed_rank", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("first_variant", T.StringType()),
    ]
)
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("assigned", T.StringType()),
    ]
)

# Event kinds, processed in this order within one run.
OWN, CLAIM, LEAVE = "own", "claim", "leave"


def _settle_key(events: pd.DataFrame) -> pd.DataFrame:
    """Claims on one key in run order; returns the key or None for every claim."""
    key = events["norm_key"].iloc[0]
    ordered = events.sort_values(["as_of", "feed_rank", "run_id", "kind", "first_variant", "slug"], na_position="first")
    records = zip(
        ordered["as_of"].tolist(), ordered["feed_rank"].tolist(), ordered["run_id"].tolist(),
        ordered["kind"].tolist(), ordered["slug"].tolist(), ordered["first_variant"].tolist(),
    )
    owner = None
    out: list[tuple] = []
    run = None
    claims: list[tuple] = []
    leaving: set = set()

    def settle() -> None:
        nonlocal owner
        if claims:
            if owner is None:
                owner = min(claims)[1]
            out.extend((run[2], slug, key if slug == owner else None) for _, slug in claims)
        if owner in leaving:
            owner = None

    for as_of, rank, run_id, kind, slug, first_variant in records:
        this_run = (as_of, rank, run_id)
        if this_run != run:
            settle()
            run, claims, leaving = this_run, [], set()
        if kind == OWN:
            owner = slug
        elif kind == CLAIM:
            claims.append((first_variant, slug))
        else:
            leaving.add(slug)
    settle()
    return pd.DataFrame(out, columns=["run_id", "slug", "assigned"])


def settle_match_keys(proposals: DataFrame, stored: DataFrame) -> DataFrame:
    """Final matching key of every slug after applying all runs' proposals.

    ``proposals``: one row per (run, slug) with ``as_of``, ``feed_rank``,
    ``run_id``, ``slug``, ``norm_key`` (proposed, may be null) and
    ``first_variant``. ``stored``: the movies table before the runs, with
    ``slug`` and ``norm_key``. Returns (slug, norm_key) for every slug that
    proposed in some run.
    """
    ship_package(proposals.sparkSession)
    stored_keys = stored.select("slug", F.col("norm_key").alias("_stored_key"))
    by_slug = Window.partitionBy("slug").orderBy(*ORDER)
    seq = proposals.join(stored_keys, "slug", "left").withColumn(
        "_prev", F.coalesce(F.lag("norm_key").over(by_slug), F.when(F.row_number().over(by_slug) == 1, F.col("_stored_key")))
    )
    # The previous proposal is held only if no later proposal replaced it;
    # a release event for a slug that does not hold the key is ignored.
    claims = seq.where(F.col("norm_key").isNotNull()).select(
        "norm_key", F.lit(CLAIM).alias("kind"), *ORDER, "slug", "first_variant"
    )
    leaves = seq.where(F.col("_prev").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("norm_key"))).select(
        F.col("_prev").alias("norm_key"), F.lit(LEAVE).alias("kind"), *ORDER, "slug", F.lit(None).cast("string").alias("first_variant")
    )
    owns = stored.where(F.col("norm_key").isNotNull()).select(
        "norm_key", F.lit(OWN).alias("kind"),
        F.lit(None).cast("timestamp").alias("as_of"), F.lit(None).cast("int").alias("feed_rank"),
        F.lit(None).cast("string").alias("run_id"), "slug", F.lit(None).cast("string").alias("first_variant"),
    )
    events = claims.unionByName(leaves).unionByName(owns).select(*EVENT_SCHEMA.fieldNames())
    settled = events.groupBy("norm_key").applyInPandas(_settle_key, RESULT_SCHEMA)
    outcome = proposals.select(*ORDER, "slug").join(settled, ["run_id", "slug"], "left")
    final = outcome.groupBy("slug").agg(
        F.max_by("assigned", F.struct(*[F.col(c) for c in ORDER])).alias("norm_key")
    )
    return final
