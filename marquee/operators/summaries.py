"""Sales summaries per variant, city and chain, and reports built on them.

Input is ``prepared_rows``. Every summary groups by the run, the feed
(``source``), the show date and the variant, so totals of different
captures never mix. Money is summed in exact integer units; venues and
cities are counted by exact name (namesakes merge), and distinct counts are
never summed across groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.chains import block_adjustment, block_rate, chain_family
from marquee.functions.clock import ist_date
from marquee.functions.geo import state_region
from marquee.functions.measures import nett_estimate, published_occupancy
from marquee.functions.numeric import from_money_units, half_even, money, to_money_units
from marquee.functions.text import language_group, split_variant_key
from marquee.operators.joins import lookup_join

SUMMARY_KEY = ("run_id", "source", "date_for", "variant_key")


def _measure_aggs(with_cities: bool) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("shows"),
        F.sum("gross_units").alias("gross_units"),
        F.sum("sold").alias("sold"),
        F.sum("total_seats").alias("total_seats"),
        F.count_distinct("venue").alias("venues"),
        F.count_if(F.col("fastfilling")).alias("fastfilling"),
        F.count_if(F.col("housefull")).alias("housefull"),
    ]
    if with_cities:
        aggs.append(F.count_distinct("city").alias("cities"))
    return aggs


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "gross": money(F.col("gross_units")),
            "occupancy": published_occupancy(F.col("sold"), F.col("total_seats")),
        }
    )


def variant_summary(prepared: DataFrame, key: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """Shows, gross, sold, seats, venues, cities, bands, occupancy and nett per variant.

    Keeps ``gross_units`` (exact money) for reports that add summaries up.
    """
    agg = _finish(prepared.groupBy(*key).agg(*_measure_aggs(with_cities=True)))
    return agg.withColumn("nett_cr_est", nett_estimate(F.col("gross"), F.col("shows")))


def _first_seen(*cols: str) -> Column:
    """Earliest row in export order (movie, city, venue, time as text, then landed position)."""
    return F.min(F.struct(*[F.col(c) for c in cols]))


FIRST_SEEN_ORDER = ("movie", "city", "venue", "time", "file_name", "pos")


def dominant_state(prepared: DataFrame, key: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """State with the largest exact gross per variant and city, and its region.

    Ties go to the state whose earliest row comes first in export order.
    """
    per_state = prepared.groupBy(*key, "city", "state").agg(
        F.sum("gross_units").alias("_units"), _first_seen(*FIRST_SEEN_ORDER).alias("_first")
    )
    rank = F.struct((-F.col("_units")).alias("neg_units"), F.col("_first").alias("first"))
    best = per_state.groupBy(*key, "city").agg(F.min_by("state", rank).alias("state"))
    return best.withColumn("region", state_region(F.col("state")))


def city_summary(prepared: DataFrame, key: Sequence[str] = SUMMARY_KEY, first_seen: bool = False) -> DataFrame:
    """Common measures per variant and city name, with dominant state and region.

    With ``first_seen`` the rows also carry ``_first``, the city's earliest
    row in export order, for ordering breakdown lists.
    """
    aggs = _measure_aggs(with_cities=False)
    if first_seen:
        aggs.append(_first_seen(*FIRST_SEEN_ORDER).alias("_first"))
    measures = _finish(prepared.groupBy(*key, "city").agg(*aggs))
    return measures.join(dominant_state(prepared, key), [*key, "city"], "left")


def chain_summary(prepared: DataFrame, key: Sequence[str] = SUMMARY_KEY, first_seen: bool = False) -> DataFrame:
    """Common measures per variant and raw chain text, PIC flag and
    block-adjusted sold and gross (occupancy stays unadjusted)."""
    aggs = _measure_aggs(with_cities=False)
    if first_seen:
        aggs.append(_first_seen(*FIRST_SEEN_ORDER).alias("_first"))
    measures = _finish(prepared.groupBy(*key, "chain").agg(*aggs))
    family = chain_family(F.col("chain"))
    sold_adj, gross_adj = block_adjustment(
        block_rate(family), F.col("sold"), from_money_units(F.col("gross_units")), F.col("total_seats")
    )
    return measures.withColumns({"is_pic": family.isNotNull(), "sold_adj": sold_adj, "gross_adj": gross_adj})


def nested_summary(prepared: DataFrame, key: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """Variant totals with city and chain breakdowns as lists in first-seen order.

    The lists hold one entry per city or chain of the variant, a bounded
    dimension, and are built after aggregation.
    """
    cities = city_summary(prepared, key, first_seen=True)
    chains = chain_summary(prepared, key, first_seen=True)
    city_entry = F.struct(
        "_first", "city", "state", "region", "venues", "shows", "gross", "sold", "total_seats",
        "fastfilling", "housefull", "occupancy",
    )
    chain_entry = F.struct(
        "_first", "chain", "venues", "shows", "gross", "sold", "total_seats", "fastfilling", "housefull",
        "occupancy", "is_pic", "sold_adj", "gross_adj",
    )
    city_lists = cities.groupBy(*key).agg(F.sort_array(F.collect_list(city_entry)).alias("_cities"))
    chain_lists = chains.groupBy(*key).agg(F.sort_array(F.collect_list(chain_entry)).alias("_chains"))

    def drop_first(entry: Column) -> Column:
        return entry.dropFields("_first")

    return (
        variant_summary(prepared, key)
        .join(city_lists, list(key), "left")
        .join(chain_lists, list(key), "left")
        .withColumn("details", F.transform("_cities", drop_first))
        .withColumn("chain_details", F.transform("_chains", drop_first))
        .drop("_cities", "_chains")
    )


def pic_share(chains: DataFrame, key: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """Gross share of PIC chains per variant, before and after block adjustment."""
    units = to_money_units(F.col("gross"))
    adj_units = to_money_units(F.col("gross_adj"))
    agg = chains.groupBy(*key).agg(
        F.sum(F.when(F.col("is_pic"), units).otherwise(F.lit(0))).alias("_pic"),
        F.sum(units).alias("_total"),
        F.sum(F.when(F.col("is_pic"), adj_units).otherwise(F.lit(0))).alias("_pic_adj"),
    )
    pic, total = from_money_units(F.col("_pic")), from_money_units(F.col("_total"))
    share = F.when(F.col("_total") != 0, half_even(F.try_divide(pic * 100.0, total), 2)).otherwise(F.lit(0.0))
    return agg.select(
        *key,
        money(F.col("_pic")).alias("pic_gross"),
        money(F.col("_total")).alias("total_gross"),
        share.alias("pic_share"),
        money(F.col("_pic_adj")).alias("pic_gross_adj"),
    )


def region_summary(cities: DataFrame, key: Sequence[str] = ("run_id", "source", "date_for")) -> DataFrame:
    """City rows summed by the region of their dominant state."""
    agg = cities.groupBy(*key, "region").agg(
        F.sum("shows").alias("shows"),
        F.sum("gross_units").alias("gross_units"),
        F.sum("sold").alias("sold"),
        F.sum("total_seats").alias("total_seats"),
        F.count_distinct("variant_key").alias("variants"),
    )
    return agg.select(
        *key, "region", "shows", money(F.col("gross_units")).alias("gross"), "sold", "total_seats", "variants",
        published_occupancy(F.col("sold"), F.col("total_seats")).alias("occupancy"),
    )


def language_group_summary(variants: DataFrame, key: Sequence[str] = ("run_id", "source", "date_for")) -> DataFrame:
    """Variant rows summed by the language group of their key."""
    _, _, language = split_variant_key(F.col("variant_key"))
    grouped = variants.withColumn("lang_group", language_group(language))
    agg = grouped.groupBy(*key, "lang_group").agg(
        F.sum("shows").alias("shows"),
        F.sum("gross_units").alias("gross_units"),
        F.sum("sold").alias("sold"),
        F.sum("total_seats").alias("total_seats"),
        F.count(F.lit(1)).alias("variants"),
    )
    return agg.select(
        *key, "lang_group", "shows", money(F.col("gross_units")).alias("gross"), "sold", "total_seats", "variants"
    )


def end_of_day_totals(variants: DataFrame, runs: DataFrame) -> DataFrame:
    """Per feed, show date and variant, the daily totals of the last run that day.

    Only daily runs count, and only rows for the run's own India date. A
    variant missing from the last run keeps its latest earlier run.
    """
    run_info = runs.where(F.col("mode") == "daily").select("run_id", F.col("as_of").alias("snapshot_at"))
    same_day = lookup_join(variants, run_info, ["run_id"], how="inner").where(F.col("date_for") == ist_date(F.col("snapshot_at")))
    latest = same_day.groupBy("source", "date_for", "variant_key").agg(
        F.max_by(F.struct(*[c for c in same_day.columns if c not in ("source", "date_for", "variant_key")]),
                 F.struct("snapshot_at", "run_id")).alias("_row")
    )
    return latest.select("source", "date_for", "variant_key", "_row.*")


def cross_feed_comparison(eod: DataFrame) -> DataFrame:
    """End-of-day gross and sold of both feeds side by side per date and variant."""
    key = ["date_for", "variant_key"]
    venue_feed = eod.where(F.col("source") == "BMS").select(
        *key, F.col("gross").alias("bms_gross"), F.col("sold").alias("bms_sold")
    )
    movie_feed = eod.where(F.col("source") == "District").select(
        *key, F.col("gross").alias("district_gross"), F.col("sold").alias("district_sold")
    )
    return venue_feed.join(movie_feed, key, "full_outer")


def sales_pace(variants: DataFrame) -> DataFrame:
    """Change between consecutive captures of each variant and show date.

    ``variants`` are per-run variant summaries with ``as_of`` and
    ``table_mode``. Per (source, mode, variant, show date), in capture
    order: sold and gross added since the previous capture and tickets sold
    per hour between the two captures; the first capture has no previous
    one and gets nulls. A window holds one variant's captures of one show
    date, a few dozen rows, never a whole hot film.
    """
    key = ["source", "table_mode", "variant_key", "date_for"]
    w = Window.partitionBy(*key).orderBy("as_of", "run_id")
    prev_sold = F.lag("sold").over(w)
    prev_units = F.lag("gross_units").over(w)
    prev_at = F.lag("as_of").over(w)
    hours = (F.unix_micros(F.col("as_of")) - F.unix_micros(prev_at)) / 3.6e9
    sold_delta = F.col("sold") - prev_sold
    return variants.select(
        "source", F.col("table_mode").alias("mode"), "variant_key", "date_for", F.col("as_of").alias("snapshot_at"),
        "sold", "gross", prev_at.alias("previous_at"), sold_delta.alias("sold_added"),
        money(F.col("gross_units") - prev_units).alias("gross_added"),
        F.when(hours > 0, half_even(sold_delta / hours, 2)).alias("sold_per_hour"),
    )
