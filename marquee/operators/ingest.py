"""Ingest of whole capture runs into the stored tables.

One call takes the landed show rows of any set of complete runs (one run,
a day of runs, or the whole history) and merges them into:

- ``current_daily`` (key source, variant) and ``current_advance`` (key
  source, variant, show date): latest variant totals;
- ``history``: one row per source, mode, variant, show date and run;
- ``city`` and ``chain``: latest breakdowns per source, mode, variant, date;
- ``show_log_bms`` and ``show_log_district``: latest counts per session;
- ``variants`` and ``movies``: the shared dimensions of both feeds;
- ``session_log``, if asked for: one log of both feeds' sessions;
- ``movie_feed_rows``, if asked for: the movie feed's rows as they were
  counted, from which totals are grouped anew when matches arrive late.

What each run says about a table is kept on its own, and the table merges
the runs in ``as_of`` order (venue feed first at equal times). So
ingesting runs one at a time, all together, out of order or twice gives the
same tables, and a run ingested again with more rows leaves nothing of its
earlier contribution. The staged rows are checkpointed once and feed every
table.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.clock import ist_date
from marquee.functions.measures import occupancy
from marquee.operators import identity, shows, summaries
from marquee.operators.claims import settle_match_keys
from marquee.operators.joins import lookup_join
from marquee.sinks.layouts import LAYOUTS
from marquee.operators.sessions import SESSION_LOG, session_rows
from marquee.sinks.warehouse import NTH, ORDER, Warehouse

ALL_TABLES = (
    "current_daily", "current_advance", "history", "city", "chain",
    "show_log_bms", "show_log_district", "variants", "movies",
)

LOGS = frozenset({"show_log_bms", "show_log_district", "session_log"})
MOVIE_FEED_ROWS = "movie_feed_rows"

RUN_KEY = ("run_id", "source", "table_mode", "as_of", "feed_rank", "date_for", "variant_key")


def run_info(runs: DataFrame) -> DataFrame:
    """Per run: as_of, feed, mode and the feed's rank (venue feed first at equal as_of)."""
    rank = F.when(F.col("feed") == "venue_feed", F.lit(0)).otherwise(F.lit(1))
    return runs.select("run_id", "as_of", "feed", F.col("mode").alias("run_mode"), rank.alias("feed_rank"))


def stage_rows(rows: DataFrame, runs: DataFrame, matches: DataFrame) -> DataFrame:
    """Defaulted, first-copy, dated rows of known runs, with resolved variant
    keys, the run's as_of and the table mode of each row."""
    deduped = shows.with_date(shows.dedupe_first(shows.normalize_show_rows(rows)))
    joined = lookup_join(deduped, run_info(runs), ["run_id"], how="inner")
    resolved = shows.resolve_variant_keys(joined, matches)
    today = ist_date(F.col("as_of"))
    movie_feed_mode = F.when(F.col("date_for") == today, F.lit("daily")).otherwise(F.lit("advance"))
    mode = F.when(F.col("source") == "BMS", F.col("run_mode")).otherwise(movie_feed_mode)
    return resolved.withColumn("table_mode", mode)


def _put(
    wh: Warehouse, table: str, rows: DataFrame, runs: DataFrame, *within_run: str, also: tuple[str, ...] = ()
) -> None:
    """Store what ``runs`` say about a table; ``within_run`` orders rows of one run that share a key.

    The columns ``also`` are kept in the record of what the runs said.
    """
    keys, update, keep, _ = LAYOUTS[table]
    order = F.struct("as_of", "feed_rank", F.col("run_id").alias("run"), *within_run).alias(ORDER)
    wh.put_runs(table, rows.select("run_id", *keys, *keep, *update, *also, order), runs)


def _summary_changes(staged: DataFrame):
    prepared = shows.with_bands(shows.live_cutoff(staged))
    variants = summaries.variant_summary(prepared, RUN_KEY)
    cities = summaries.city_summary(prepared, RUN_KEY)
    chains = summaries.chain_summary(prepared, RUN_KEY)
    return variants, cities, chains


def merge_current(wh: Warehouse, variants: DataFrame, runs: DataFrame) -> None:
    base = variants.withColumn("fetched_at", F.col("as_of"))
    _put(wh, "current_daily", base.where(F.col("table_mode") == "daily"), runs, "date_for")
    _put(wh, "current_advance", base.where(F.col("table_mode") == "advance"), runs)


def merge_history(wh: Warehouse, variants: DataFrame, runs: DataFrame) -> None:
    """One row per source, mode, variant, show date and run; a replayed run changes nothing."""
    _put(wh, "history", variants.withColumns({"mode": F.col("table_mode"), "snapshot_at": F.col("as_of")}), runs)


def merge_breakdown(wh: Warehouse, table: str, rows: DataFrame, runs: DataFrame) -> None:
    """Rows per city or chain."""
    _put(wh, table, rows.withColumnRenamed("table_mode", "mode"), runs)


def log_rows(staged: DataFrame, source: str) -> DataFrame:
    """Session-log records of one feed: the last copy per run, show date and session.

    Staged rows are already unique per run and screening, and the session
    key joins the screening's fields with '|', so two rows of a run can share
    a key only if one of those fields contains '|' (a key built from fields
    without it has exactly three separators). Only such rows go through the
    last-copy window; all others pass without a shuffle.
    """
    rows = staged.where(F.col("source") == source).withColumns(
        {
            "show_date": F.col("date_for"),
            "session_key": shows.session_key(staged),
            "occupancy": occupancy(F.col("sold"), F.col("total_seats")),
        }
    )
    has_bar = F.lit(False)
    for c in shows.SCREENING_KEY:
        has_bar = has_bar | F.col(c).contains("|")
    plain = rows.where(~has_bar)
    barred = shows.dedupe_last(rows.where(has_bar), keys=("show_date", "session_key"), order=("file_name", "pos"))
    return plain.unionByName(barred)


def merge_show_log(wh: Warehouse, table: str, staged: DataFrame, source: str, runs: DataFrame) -> None:
    stamp = {"first_seen_at": F.col("as_of"), "last_updated_at": F.col("as_of")}
    _put(wh, table, log_rows(staged, source).withColumns(stamp), runs)


def merge_session_log(wh: Warehouse, staged: DataFrame, runs: DataFrame) -> None:
    """Sessions of both feeds, with rows beyond the live cutoff."""
    rows = session_rows(staged.withColumn("live", shows.counts_live()))
    _put(wh, SESSION_LOG, rows, runs, NTH, also=("table_mode", "live"))


def _run_variants(variants: DataFrame) -> DataFrame:
    """Variant dimension rows of each run that produced summaries."""
    by = ["run_id", "as_of", "feed_rank"]
    return identity.variant_dimension(variants.select(*by, "variant_key"), by=by)


def merge_variants(wh: Warehouse, variants: DataFrame, runs: DataFrame) -> None:
    _put(wh, "variants", _run_variants(variants).withColumn("created_at", F.col("as_of")), runs)


def merge_movies(wh: Warehouse, variants: DataFrame, stored_movies: DataFrame, runs: DataFrame) -> None:
    """Movies from each run's variants, claiming unique matching keys run by run.

    The table starts from ``stored_movies`` the first time. The matching keys
    of every proposing slug are settled over the full proposal history kept
    in ``movie_proposals``, so runs may arrive in any order.
    """
    proposals = identity.movie_dimension(_run_variants(variants), by=["run_id", "as_of", "feed_rank"])
    wh.put_runs("movie_proposals", proposals.select(
        "run_id", "slug", "as_of", "feed_rank", "canonical_name", "norm_key", "first_variant"
    ), runs)
    base = wh.read("movies_base")
    if base is None:
        wh.write("movies_base", stored_movies.select("slug", "canonical_name", "norm_key", "first_seen_at", "last_updated"),
                 reads_table=False)
        base = wh.read("movies_base")
    history = wh.run_rows("movie_proposals")
    settled = settle_match_keys(history, base)
    firsts = history.groupBy("slug").agg(
        F.min_by("canonical_name", F.struct("as_of", "feed_rank", "run_id")).alias("_name"),
        F.min("as_of").alias("_first"),
        F.max("as_of").alias("_last"),
    )
    proposed = firsts.join(settled, "slug")
    movies = _movies_rows(base, proposed)
    wh.write("movies", movies, reads_table=False)


def _movies_rows(base: DataFrame, proposed: DataFrame) -> DataFrame:
    b = base.select(
        "slug", F.col("canonical_name").alias("_b_name"), F.col("norm_key").alias("_b_key"),
        F.col("first_seen_at").alias("_b_first"), F.col("last_updated").alias("_b_last"),
    )
    joined = b.join(proposed, "slug", "full_outer")
    in_base = F.col("_b_first").isNotNull()
    proposed_any = F.col("_first").isNotNull()
    return joined.select(
        "slug",
        F.when(in_base, F.col("_b_name")).otherwise(F.col("_name")).alias("canonical_name"),
        F.when(proposed_any, F.col("norm_key")).otherwise(F.col("_b_key")).alias("norm_key"),
        F.when(in_base, F.col("_b_first")).otherwise(F.col("_first")).alias("first_seen_at"),
        F.when(proposed_any, F.col("_last")).otherwise(F.col("_b_last")).alias("last_updated"),
    )


def ingest_runs(
    wh: Warehouse,
    rows: DataFrame,
    runs: DataFrame,
    matches: DataFrame,
    stored_movies: DataFrame,
    tables: Iterable[str] = ALL_TABLES,
    granular_only: bool = False,
    aggregates_only: bool = False,
) -> None:
    """Merge the landed rows of complete runs into the requested tables.

    ``granular_only`` writes only the session logs; ``aggregates_only``
    writes everything but the logs. Setting both is an error.
    """
    if granular_only and aggregates_only:
        raise ValueError("granular_only and aggregates_only exclude each other")
    tables = set(tables)
    if granular_only:
        tables &= LOGS
    if aggregates_only:
        tables -= LOGS
    ingest_staged(wh, stage_rows(rows, runs, matches), runs, stored_movies, tables)


def ingest_staged(
    wh: Warehouse, staged: DataFrame, runs: DataFrame, stored_movies: DataFrame, tables: Iterable[str]
) -> None:
    """Merge staged rows (``stage_rows``) of complete runs into the requested tables."""
    tables = set(tables)
    # An intermediate read by two or more outputs is checkpointed once; one
    # read by a single output is left lazy.
    current = bool({"current_daily", "current_advance"} & tables)
    wants_variants = current or bool({"history", "variants", "movies"} & tables)
    # The city breakdown reads the staged rows twice (measures and dominant
    # state, with different columns, so no shuffle is shared between them).
    staged_readers = wants_variants + 2 * ("city" in tables) + ("chain" in tables) + len(LOGS & tables)
    variant_readers = 2 * current + len({"history", "variants", "movies"} & tables)
    if staged_readers > 1:
        staged = staged.checkpoint(eager=True)
    variants, cities, chains = _summary_changes(staged)
    if variant_readers > 1:
        variants = variants.checkpoint(eager=True)
    steps = []
    if current:
        steps.append(lambda: merge_current(wh, variants, runs))
    if "history" in tables:
        steps.append(lambda: merge_history(wh, variants, runs))
    if "city" in tables:
        steps.append(lambda: merge_breakdown(wh, "city", cities, runs))
    if "chain" in tables:
        steps.append(lambda: merge_breakdown(wh, "chain", chains, runs))
    if "show_log_bms" in tables:
        steps.append(lambda: merge_show_log(wh, "show_log_bms", staged, "BMS", runs))
    if "show_log_district" in tables:
        steps.append(lambda: merge_show_log(wh, "show_log_district", staged, "District", runs))
    if SESSION_LOG in tables:
        steps.append(lambda: merge_session_log(wh, staged, runs))
    if MOVIE_FEED_ROWS in tables:
        steps.append(lambda: wh.put_runs(MOVIE_FEED_ROWS, staged.where(F.col("source") == "District"), runs))
    if "variants" in tables:
        steps.append(lambda: merge_variants(wh, variants, runs))
    if "movies" in tables:
        steps.append(lambda: merge_movies(wh, variants, stored_movies, runs))
    run_concurrently(steps)


def reconcile_matches(
    wh: Warehouse, runs: DataFrame, matches: DataFrame, stored_movies: DataFrame, tables: Iterable[str] = ALL_TABLES
) -> int:
    """Group stored movie-feed totals anew by ``matches``; returns how many runs that changed.

    Works from the rows that ingests kept in ``movie_feed_rows``. Runs with a
    row whose variant key changes are counted again from those rows, and what
    they say replaces what they said before, in every table. Where no key
    changes, nothing is written.
    """
    rows = wh.run_rows(MOVIE_FEED_ROWS)
    if rows is None:
        return 0
    resolved = shows.resolve_variant_keys(rows.withColumnRenamed("variant_key", "_stored_key"), matches)
    changed = resolved.where(~F.col("variant_key").eqNullSafe(F.col("_stored_key"))).select("run_id").distinct()
    changed = runs.join(changed, "run_id", "left_semi").checkpoint(eager=True)
    number = changed.count()
    if number:
        again = resolved.drop("_stored_key").join(changed.select("run_id"), "run_id", "left_semi")
        ingest_staged(wh, again, changed, stored_movies, {*tables, MOVIE_FEED_ROWS})
    return number


def run_concurrently(steps: list) -> None:
    """Run independent table merges as concurrent Spark jobs.

    Each step reads checkpointed inputs and writes its own tables, so the
    steps share nothing but the cluster; their small stages overlap instead
    of queuing. The first failure is raised after all steps have ended.
    """
    if len(steps) <= 1:
        for step in steps:
            step()
        return
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
