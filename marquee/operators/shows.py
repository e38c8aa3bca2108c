"""Show-row transforms: defaults, dedupe, live cutoff, date routing, log records.

A show row is one observation of one screening in one capture run. Counts
are cumulative per session, so a run's rows are deduplicated rather than
summed. Every order-dependent step orders by the landed position
(``file_name`` compared as text, then ``pos``), never by arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.clock import date_code_to_date, ist_date
from marquee.functions.measures import fast_filling, housefull, occupancy
from marquee.functions.numeric import to_money_units
from marquee.functions.text import fallback_variant_key
from marquee.operators.joins import lookup_join

# Columns that become 'Unknown' when null or empty.
UNKNOWN_DEFAULTS = ("movie", "venue", "chain", "city", "state")
# Columns that become '' when null.
EMPTY_DEFAULTS = ("address", "time", "audi", "session_id")
# Measures that become 0 when null.
ZERO_DEFAULTS = ("total_seats", "sold", "available", "gross")

# A screening within one run: venue, clock text, session id and auditorium.
SCREENING_KEY = ("venue", "time", "session_id", "audi")
# Landed position of a show row.
LANDED_ORDER = ("file_name", "pos")

# Minutes after capture beyond which a daily venue-feed show is left out of
# live totals (the session log still records it).
LIVE_CUTOFF_MINUTES = 180.0


def normalize_show_rows(rows: DataFrame) -> DataFrame:
    """Fill defaults so every grouping column is present. Nothing is trimmed."""
    present = set(rows.columns)
    changes: dict[str, Column] = {}
    for c in UNKNOWN_DEFAULTS:
        if c in present:
            changes[c] = F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("Unknown")).otherwise(F.col(c))
    for c in EMPTY_DEFAULTS:
        if c in present:
            changes[c] = F.coalesce(F.col(c), F.lit(""))
    for c in ZERO_DEFAULTS:
        if c in present:
            changes[c] = F.coalesce(F.col(c), F.lit(0).cast(rows.schema[c].dataType))
    if "source" in present:
        changes["source"] = F.coalesce(F.col("source"), F.lit("BMS"))
    return rows.withColumns(changes)


def _ordered(order: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc() if descending else c.asc() for c in cols]


def keep_one(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    last: bool,
) -> DataFrame:
    """Keep the first (or last) row per key in ``order``.

    ``row_number() == 1`` plans as a group limit on both sides of the shuffle,
    so a hot key is cut to one row per map task before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*_ordered(order, last))
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_first(
    rows: DataFrame,
    keys: Sequence[str] = SCREENING_KEY,
    within: Sequence[str] = ("run_id",),
    order: Sequence[str | Column] = LANDED_ORDER,
) -> DataFrame:
    """Keep the first landed copy of every screening within each run.

    Copies of a file landed twice are identical, so the later landing is
    dropped by ordering on ``landed_at`` last when it is present.
    """
    order = list(order) + (["landed_at"] if "landed_at" in rows.columns and tuple(order) == LANDED_ORDER else [])
    return keep_one(rows, [*within, *keys], order, last=False)


def dedupe_last(
    rows: DataFrame,
    keys: Sequence[str] = ("source", "date_code", *SCREENING_KEY),
    within: Sequence[str] = ("run_id",),
    order: Sequence[str | Column] = LANDED_ORDER,
) -> DataFrame:
    """Keep the last landed copy of every screening within each run, as merges do.

    Two landings of one file position are told apart by ``landed_at``; the
    later landing is the later copy.
    """
    order = list(order) + (["landed_at"] if "landed_at" in rows.columns and tuple(order) == LANDED_ORDER else [])
    return keep_one(rows, [*within, *keys], order, last=True)


def with_date(rows: DataFrame) -> DataFrame:
    """Drop rows without a date code and add ``date_for``."""
    dated = rows.where(F.col("date_code").isNotNull() & (F.col("date_code") != ""))
    return dated.withColumn("date_for", date_code_to_date(F.col("date_code")))


def counts_live(minutes: float = LIVE_CUTOFF_MINUTES) -> Column:
    """Whether a row counts toward live totals.

    Daily venue-feed rows count when the show starts at most ``minutes``
    after capture, or has started, or has no minutes; other rows all count.
    """
    daily_venue_feed = (F.col("source") == "BMS") & (F.col("mode") == "daily")
    return ~daily_venue_feed | F.col("mins_left").isNull() | (F.col("mins_left") <= minutes)


def live_cutoff(rows: DataFrame, minutes: float = LIVE_CUTOFF_MINUTES) -> DataFrame:
    """Keep rows that count toward live totals."""
    return rows.where(counts_live(minutes))


def route_by_date(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the business date and the table mode of every dated row.

    Venue-feed rows take their run's mode. Movie-feed rows are daily when
    their date is the run's India date and advance otherwise, past dates too.
    """
    run_info = runs.select("run_id", F.col("as_of"), F.col("mode").alias("_run_mode"))
    routed = lookup_join(with_date(rows), run_info, ["run_id"])
    today = ist_date(F.col("as_of"))
    movie_feed_mode = F.when(F.col("date_for") == today, F.lit("daily")).otherwise(F.lit("advance"))
    mode = F.when(F.col("source") == "BMS", F.col("_run_mode")).otherwise(movie_feed_mode)
    return routed.withColumn("table_mode", mode).drop("_run_mode")


def best_matches(matches: DataFrame) -> DataFrame:
    """One venue-feed key per movie-feed id: the largest non-null, non-empty key."""
    usable = matches.where(F.col("variant_key").isNotNull() & (F.col("variant_key") != ""))
    return usable.groupBy("district_movie_id").agg(F.max("variant_key").alias("_matched_key"))


def resolve_variant_keys(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``variant_key``: the movie text for venue-feed rows, the matched
    venue-feed key for movie-feed rows, else a stand-in key. Adds no rows."""
    joined = lookup_join(rows, best_matches(matches), ["district_movie_id"])
    fallback = fallback_variant_key(F.col("movie"), F.col("language"))
    key = F.when(F.col("source") == "District", F.coalesce(F.col("_matched_key"), fallback)).otherwise(F.col("movie"))
    return joined.withColumn("variant_key", key).drop("_matched_key")


def with_bands(rows: DataFrame) -> DataFrame:
    """Add per-row occupancy, fill-band flags and exact money units."""
    occ = occupancy(F.col("sold"), F.col("total_seats"))
    return rows.withColumns(
        {
            "occupancy": occ,
            "fastfilling": fast_filling(occ),
            "housefull": housefull(occ),
            "gross_units": to_money_units(F.col("gross")),
        }
    )


def prepared_rows(rows: DataFrame, matches: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Rows that feed the summaries.

    Defaults, first copy per screening and run, dated rows only, live cutoff,
    resolved variant keys, and per-row bands. With ``runs`` the rows also get
    their run's ``as_of`` and table mode.
    """
    out = live_cutoff(with_date(dedupe_first(normalize_show_rows(rows))))
    if runs is not None:
        run_info = runs.select("run_id", "as_of", F.col("mode").alias("_run_mode"))
        out = lookup_join(out, run_info, ["run_id"])
        today = ist_date(F.col("as_of"))
        movie_feed_mode = F.when(F.col("date_for") == today, F.lit("daily")).otherwise(F.lit("advance"))
        out = out.withColumn(
            "table_mode", F.when(F.col("source") == "BMS", F.col("_run_mode")).otherwise(movie_feed_mode)
        ).drop("_run_mode")
    return with_bands(resolve_variant_keys(out, matches))


def session_key(rows: DataFrame) -> Column:
    """venue|time|session_id|audi, nulls skipped."""
    return F.concat_ws("|", *[F.col(c) for c in SCREENING_KEY])


def show_log_rows(rows: DataFrame) -> DataFrame:
    """Session-log records: show date, session key, unrounded occupancy.

    Expects defaulted, deduplicated rows; rows without a date are dropped.
    The venue feed's variant is the movie text.
    """
    dated = with_date(rows)
    return dated.withColumns(
        {
            "show_date": F.col("date_for"),
            "session_key": session_key(dated),
            "occupancy": occupancy(F.col("sold"), F.col("total_seats")),
        }
    )
