"""Golden cases of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import chains, clock, geo, measures, numeric, text


def one(spark, expr, value, dtype: T.DataType = T.StringType()):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("x", dtype)]))
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "value, places, expected",
    [(2.675, 2, 2.67), (2.665, 2, 2.67), (0.125, 2, 0.12), (1.0000005, 6, 1.000001), (-2.675, 2, -2.67)],
)
def test_half_even_rounds_the_binary_value(spark, value, places, expected):
    assert one(spark, lambda c: numeric.half_even(c, places), value, T.DoubleType()) == expected


@pytest.mark.parametrize(
    "gross, shows, expected",
    [(3000.0, 1, 0.000264), (5_700_000.0, 3, 0.5), (12_345_678.0, 9, 1.09), (0.0, 4, 0.0), (5000.0, 0, 0.0),
     (-10.0, 2, 0.0)],
)
def test_nett_estimate(spark, gross, shows, expected):
    df = spark.createDataFrame([(gross, shows)], "gross double, shows long")
    assert df.select(measures.nett_estimate(F.col("gross"), F.col("shows"))).first()[0] == expected


@pytest.mark.parametrize("gross, expected", [(3000.0, 0.0003), (None, 0.0), (0.0, 0.0), (-25_000_000.0, -2.5)])
def test_gross_in_crores(spark, gross, expected):
    assert one(spark, measures.gross_in_crores, gross, T.DoubleType()) == expected


def test_block_adjustment_example(spark):
    df = spark.createDataFrame([("PVR", 99, 19800.0, 100), ("INOX", 50, 100.0, 80), ("Local", 5, 9.0, 10)],
                               "chain string, sold long, gross double, seats long")
    fam = chains.chain_family(F.col("chain"))
    sold_adj, gross_adj = chains.block_adjustment(chains.block_rate(fam), F.col("sold"), F.col("gross"), F.col("seats"))
    got = [tuple(r) for r in df.select(sold_adj, gross_adj).collect()]
    assert got == [(98, 19600.0), (50, 100.0), (5, 9.0)]


@pytest.mark.parametrize(
    "chain, family",
    [("PVR: Orbit", "PVR"), ("pvr inox", "PVR INOX"), ("Cinepolis", "CINEPOLIS"), ("Cinépolis", None),
     ("Equinox", "INOX"), (None, None), ("Sitara", None)],
)
def test_chain_family(spark, chain, family):
    assert one(spark, chains.chain_family, chain) == family


@pytest.mark.parametrize(
    "state, region",
    [("Tamil Nadu", "South"), ("  tamil nadu ", "South"), ("KARNATAKA", "South"), ("NCR", "Other"),
     ("Jammu & Kashmir", "North"), ("Delhi\t", "North"), ("Atlantis", "Other"), ("", "Other")],
)
def test_state_region(spark, state, region):
    assert one(spark, geo.state_region, state) == region


@pytest.mark.parametrize(
    "key, parts",
    [("War 2 [2D | Hindi]", ("War 2", "2D", "Hindi")),
     ("Alpha [Hindi]", ("Alpha [Hindi]", "", "")),
     ("Alpha (2024) [3D | IMAX | English]", ("Alpha (2024)", "3D", "IMAX | English")),
     ("  Beta  [ 2D |  Tamil ] ", ("Beta", "2D", "Tamil")),
     ("Plain", ("Plain", "", ""))],
)
def test_split_variant_key(spark, key, parts):
    df = spark.createDataFrame([(key,)], "k string")
    assert tuple(df.select(*text.split_variant_key(F.col("k"))).first()) == parts


@pytest.mark.parametrize(
    "name, slug", [("Café ﬁre", "caf-re"), ("War 2", "war-2"), ("--Hello,  World!--", "hello-world"), ("कांतारा", "")]
)
def test_title_slug(spark, name, slug):
    assert one(spark, text.title_slug, name) == slug


@pytest.mark.parametrize(
    "name, key",
    [("Café ﬁre", "cafe fire"), ("1917", ""), ("War 2 [IMAX] 2025", "war 2"), ("Saiyaara Box Office Day 3", "saiyaara"),
     ("Æon  Flux!", "on flux")],
)
def test_title_match_key(spark, name, key):
    assert one(spark, text.title_match_key, name) == key


@pytest.mark.parametrize(
    "language, group",
    [("Hindi", "Hindi"), ("hindi", "Other"), (" English ", "English"), ("IMAX | English", "English"),
     ("english (subtitled)", "English"), ("Tamil", "South"), ("tamil", "Other"), ("", "Other"), ("Tulu", "South")],
)
def test_language_group(spark, language, group):
    assert one(spark, text.language_group, language) == group


def test_compose_and_fallback_keys(spark):
    df = spark.createDataFrame(
        [("Alpha", " 2D ", "Hindi"), ("Beta", "", None), (None, "3D", ""), ("Gamma ", None, " Tamil")],
        "t string, f string, l string",
    )
    got = [r[0] for r in df.select(text.compose_variant_key(F.col("t"), F.col("f"), F.col("l"))).collect()]
    assert got == ["Alpha [2D | Hindi]", "Beta", "Unknown [3D]", "Gamma  [Tamil]"]
    fb = [r[0] for r in df.select(text.fallback_variant_key(F.col("t"), F.col("l"))).collect()]
    assert fb == ["Alpha [District | Hindi]", "Beta [District | Unknown]", "Unknown [District | Unknown]",
                  "Gamma  [District | Tamil]"]
    empty = spark.createDataFrame([("", " Hindi ")], "t string, l string")
    assert empty.select(text.fallback_variant_key(F.col("t"), F.col("l"))).first()[0] == " [District | Hindi]"


@pytest.mark.parametrize(
    "iso, time, code",
    [("2026-07-14T09:50", "9:50 AM", "20260714"), ("2026-07-14T00:05", "12:05 AM", "20260714"),
     ("2026-07-14T12:00", "12:00 PM", "20260714"), ("2026-07-14T23:59", "11:59 PM", "20260714"),
     ("2026-07-14T09:50:00", "2026-07-14T09:50:00", "20260714"), ("", "", ""), (None, None, "")],
)
def test_show_time_format(spark, iso, time, code):
    df = spark.createDataFrame([(iso,)], "s string")
    assert tuple(df.select(clock.format_show_time(F.col("s")), clock.show_date_code(F.col("s"))).first()) == (time, code)


@pytest.mark.parametrize(
    "time, captured, minutes",
    [("09:30 PM", dt.datetime(2026, 11, 10, 14, 0), 120.0),  # captured 19:30 India time
     ("7:31 PM", dt.datetime(2026, 11, 10, 14, 0), 1.0),
     ("12:10 AM", dt.datetime(2026, 11, 10, 14, 0), -1160.0),   # after midnight stays on the capture day
     ("TBA", dt.datetime(2026, 11, 10, 14, 0), 9999.0),
     ("", dt.datetime(2026, 11, 10, 14, 0), 9999.0),
     (None, dt.datetime(2026, 11, 10, 14, 0), 9999.0)],
)
def test_minutes_to_show(spark, time, captured, minutes):
    df = spark.createDataFrame([(time, captured)], "t string, c timestamp")
    assert df.select(clock.minutes_to_show(F.col("t"), F.col("c"))).first()[0] == minutes


def test_occupancy_and_bands(spark):
    df = spark.createDataFrame([(49, 100), (50, 100), (97, 99), (98, 100), (120, 100), (-5, 10), (3, 0)],
                               "sold long, seats long")
    occ = measures.occupancy(F.col("sold"), F.col("seats"))
    got = [tuple(r) for r in df.select(occ, measures.fast_filling(occ), measures.housefull(occ)).collect()]
    assert [g[1:] for g in got] == [(False, False), (True, False), (True, False), (False, True), (False, True),
                                    (False, False), (False, False)]
    assert got[-1][0] == 0.0 and got[4][0] == 120.0
