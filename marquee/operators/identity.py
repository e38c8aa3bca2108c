"""Movie identity: variant and movie dimensions and unique matching keys.

Both feeds share one movies table keyed by slug, whose ``norm_key`` (the
title matching key) must stay unique. Dimensions are built from distinct
variant keys, so the per-row Python step (NFKD in the matching key) only
ever sees one row per movie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import language_group, split_variant_key, title_match_key, title_slug
from marquee.session import ship_package


def variant_dimension(variant_keys: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct variant key (within each ``by`` group): slug, format, language and group."""
    keys = variant_keys.select(*by, "variant_key").where(F.col("variant_key").isNotNull()).distinct()
    name, fmt, language = split_variant_key(F.col("variant_key"))
    return keys.select(
        *by,
        "variant_key",
        title_slug(name).alias("movie_slug"),
        language.alias("language"),
        language_group(language).alias("lang_group"),
        fmt.alias("format"),
    )


def movie_dimension(variants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per slug (within each ``by`` group), named after its largest variant key.

    Also carries the slug's smallest variant key, which decides who claims a
    contested matching key. An empty matching key is stored as null. The
    matching key (whose NFKD step runs in Python) is computed once per
    distinct name and joined back.
    """
    per_slug = variants.groupBy(*by, F.col("movie_slug").alias("slug")).agg(
        F.max("variant_key").alias("_largest"),
        F.min("variant_key").alias("first_variant"),
        F.count(F.lit(1)).alias("variants"),
    )
    name, _, _ = split_variant_key(F.col("_largest"))
    named = per_slug.withColumn("canonical_name", name)
    ship_package(variants.sparkSession)
    names = named.select("canonical_name").distinct()
    keys = names.withColumn("norm_key", F.nullif(title_match_key(F.col("canonical_name")), F.lit("")))
    # Names are never null here. The name list is only known after the
    # upstream aggregation, so the join is left to adaptive execution, which
    # broadcasts it from its measured size instead of counting it first.
    return named.join(keys, "canonical_name", "left").select(
        *by, "slug", "canonical_name", "norm_key", "variants", "first_variant"
    )


def claim_match_keys(movies: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign matching keys so that no two slugs share one.

    A stored slug owns its non-null key. An incoming slug keeps its key when
    it owns it, loses it when another stored slug owns it, and otherwise the
    incoming slug with the smallest first variant wins among those sharing it.
    """
    owners = stored.where(F.col("norm_key").isNotNull()).select("norm_key", F.col("slug").alias("_owner"))
    joined = movies.join(owners, "norm_key", "left")
    contenders = joined.where(F.col("norm_key").isNotNull() & F.col("_owner").isNull())
    winners = contenders.groupBy("norm_key").agg(F.min_by("slug", "first_variant").alias("_winner"))
    claimed = joined.join(winners, "norm_key", "left")
    keeps = F.when(F.col("_owner").isNotNull(), F.col("_owner") == F.col("slug")).otherwise(
        F.col("_winner") == F.col("slug")
    )
    return claimed.withColumn("norm_key", F.when(F.col("norm_key").isNotNull() & keeps, F.col("norm_key"))).drop(
        "_owner", "_winner"
    )
