"""Summary and report jobs over the landed show rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.chains import block_rate, chain_family as family_expr
from marquee.functions.geo import state_region as region_expr
from marquee.operators import shows, summaries
from marquee.operators.ingest import RUN_KEY, stage_rows
from marquee.sources.tables import capture_runs, movie_matches, read_table, show_rows

KEY = list(summaries.SUMMARY_KEY)
MEASURES = ["shows", "gross", "sold", "total_seats", "venues", "fastfilling", "housefull", "occupancy"]
VARIANT_COLUMNS = [*KEY, *MEASURES, "cities", "nett_cr_est"]


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Summary input: defaulted, first-copy, dated, live rows with resolved keys."""
    return shows.prepared_rows(show_rows(spark, folder), movie_matches(spark, folder))


def variant_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, feed, show date and variant: the common measures, cities and nett."""
    return summaries.variant_summary(prepared(spark, folder)).select(*VARIANT_COLUMNS)


def nett_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated nett crores of every variant summary row."""
    return summaries.variant_summary(prepared(spark, folder)).select(*KEY, "nett_cr_est")


def city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per variant and city name: measures with the dominant state and region."""
    return summaries.city_summary(prepared(spark, folder)).select(*KEY, "city", "state", "region", *MEASURES)


def dominant_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state earning most gross per variant and city, with its region."""
    return summaries.dominant_state(prepared(spark, folder)).select(*KEY, "city", "state", "region")


def chain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per variant and chain text: measures, PIC flag and block-adjusted figures."""
    return summaries.chain_summary(prepared(spark, folder)).select(
        *KEY, "chain", "is_pic", "sold_adj", "gross_adj", *MEASURES
    )


def block_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Block-adjusted sold and gross of every chain summary row."""
    return summaries.chain_summary(prepared(spark, folder)).select(*KEY, "chain", "sold_adj", "gross_adj")


def nested_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Variant totals with nested city and chain breakdowns in first-seen order."""
    return summaries.nested_summary(prepared(spark, folder)).select(*VARIANT_COLUMNS, "details", "chain_details")


def pic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Gross share of PIC chains per variant, before and after block adjustment."""
    return summaries.pic_share(summaries.chain_summary(prepared(spark, folder)))


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """City summaries added up by the region of their dominant state."""
    return summaries.region_summary(summaries.city_summary(prepared(spark, folder)))


def language_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Variant summaries added up by language group."""
    return summaries.language_group_summary(summaries.variant_summary(prepared(spark, folder)))


def end_of_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, show date and variant, the totals of the day's last daily run."""
    variants = summaries.variant_summary(prepared(spark, folder)).select(*VARIANT_COLUMNS)
    eod = summaries.end_of_day_totals(variants, capture_runs(spark, folder))
    return eod.select("source", "date_for", "variant_key", "snapshot_at", *MEASURES, "cities", "nett_cr_est")


def cross_feed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day gross and sold of the two feeds side by side."""
    return summaries.cross_feed_comparison(end_of_day_totals(spark, folder))


def chain_family(spark: SparkSession, folder: str) -> DataFrame:
    """PIC family and block rate of every distinct chain text."""
    chains = show_rows(spark, folder).select("chain").where(F.col("chain").isNotNull()).distinct()
    family = family_expr(F.col("chain"))
    return chains.select("chain", family.alias("family"), block_rate(family).alias("rate"))


def state_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region of every distinct state text in show rows and the venue registry."""
    states = (
        show_rows(spark, folder).select("state")
        .unionByName(read_table(spark, folder, "registry_records", ["state"]))
        .where(F.col("state").isNotNull())
        .distinct()
    )
    return states.select("state", region_expr(F.col("state")).alias("region"))


def sales_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets and gross added between consecutive captures of each variant and show date."""
    staged = stage_rows(show_rows(spark, folder), capture_runs(spark, folder), movie_matches(spark, folder))
    variants = summaries.variant_summary(shows.with_bands(shows.live_cutoff(staged)), RUN_KEY)
    return summaries.sales_pace(variants)
