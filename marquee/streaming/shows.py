"""Streaming ingest of landed show rows, one complete capture run at a time.

Rows stream in as they land. Each micro-batch is first staged (written
under its batch id in folders by run date, so a replayed batch overwrites
itself and a run's rows are read from its date's folders), with per-run
counts. A run is
ingested once the stream has seen data landed at or after the run's
``completed_at``, and always whole: all of its staged rows are read back and
merged. Files that land after their run was ingested mark the run for
another ingest; the order-aware merges make that exact, so the final
tables equal a batch replay of all runs. When the input is finished
(``finish=True``) every staged run is ingested.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.clock import ist_date
from marquee.operators.ingest import ALL_TABLES, ingest_runs
from marquee.operators.joins import lookup_join
from marquee.sinks.warehouse import Warehouse
from marquee.sources.tables import stream_path

STAGED = "landed_rows"
COUNTS = "landed_counts"
PROGRESS = "run_progress"


def _pending_runs(wh: Warehouse, runs: DataFrame, finish: bool) -> DataFrame:
    """Complete runs whose staged rows outnumber those already ingested.

    Reads only the per-batch, per-run counts, never the staged rows.
    """
    counts = wh.read(COUNTS).groupBy("run_id").agg(
        F.sum("rows").alias("staged_rows"), F.max("last_landed_at").alias("last_landed_at")
    )
    done = wh.read(PROGRESS)
    if done is not None:
        counts = counts.join(done.select("run_id", "ingested_rows"), "run_id", "left")
    else:
        counts = counts.withColumn("ingested_rows", F.lit(None).cast("long"))
    dirty = counts.where(F.col("ingested_rows").isNull() | (F.col("staged_rows") > F.col("ingested_rows")))
    ready = dirty.join(runs.select("run_id", "completed_at"), "run_id")
    if not finish:
        clock = counts.agg(F.max("last_landed_at")).first()[0]
        ready = ready.where(F.col("completed_at") <= F.lit(clock))
    return ready.select("run_id", "staged_rows")


def ingest_ready_runs(
    wh: Warehouse, runs: DataFrame, matches: DataFrame, stored_movies: DataFrame, finish: bool = False
) -> int:
    """Ingest every complete run with new staged rows; returns how many runs were ingested."""
    if wh.read(COUNTS) is None:
        return 0
    ready = _pending_runs(wh, runs, finish).checkpoint(eager=True)
    n = ready.count()
    if n == 0:
        return 0
    ready_ids = ready.select("run_id")
    # Staged rows sit in folders by run date; the broadcast (run date, run)
    # pairs prune the scan to the dates of the ready runs.
    ready_keys = run_days(runs).join(ready.select("run_id"), "run_id").select("run_day", "run_id")
    staged = wh.read(STAGED).withColumn("run_day", F.col("run_day").cast("date"))
    rows = staged.join(ready_keys, ["run_day", "run_id"], "left_semi").drop("batch", "run_day")
    ingest_runs(wh, rows, runs.join(ready_ids, "run_id", "left_semi"), matches, stored_movies, ALL_TABLES)
    progress = ready.select("run_id", F.col("staged_rows").alias("ingested_rows"))
    done = wh.read(PROGRESS)
    if done is not None:
        progress = done.join(progress.select("run_id"), "run_id", "left_anti").unionByName(progress)
    wh.write(PROGRESS, progress)
    return n


def run_days(runs: DataFrame) -> DataFrame:
    """Each run's India calendar date, the folder its staged rows go to."""
    return runs.select("run_id", ist_date(F.col("as_of")).alias("run_day"))


def stage_batch(wh: Warehouse, batch: DataFrame, batch_id: int, runs: DataFrame) -> None:
    """Stage one micro-batch under its batch id, in folders by run date, with its per-run counts.

    A replayed batch id overwrites its own folders, so staging is idempotent.
    Rows of runs unknown to ``runs`` are kept under a null date; they are
    never ingested, as in a batch replay.
    """
    dated = lookup_join(batch, run_days(runs), ["run_id"])
    dated.write.mode("overwrite").partitionBy("run_day").parquet(f"{wh.path(STAGED)}/batch={batch_id}")
    counts = batch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("last_landed_at")
    )
    counts.write.mode("overwrite").parquet(f"{wh.path(COUNTS)}/batch={batch_id}")


def stream_show_rows(
    spark: SparkSession,
    source: str,
    schema,
    wh: Warehouse,
    runs: DataFrame,
    matches: DataFrame,
    stored_movies: DataFrame,
    source_options: Mapping[str, str] = MappingProxyType({}),
    checkpoint: str | None = None,
    finish: bool = True,
) -> None:
    """Run the stream over the landed table at ``source``, a file or a folder of part files, until it is consumed.

    A batch takes all files that have landed; ``source_options`` (such as
    maxFilesPerTrigger or maxBytesPerTrigger) can make batches smaller.
    Uses ``trigger(availableNow=True)``; the checkpoint (default: inside the
    warehouse) lets a restarted stream resume without losing or repeating a
    batch.
    """
    checkpoint = checkpoint or f"{wh.root}/_checkpoints/show_rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stage_batch(wh, batch, batch_id, runs)
        ingest_ready_runs(wh, runs, matches, stored_movies, finish=False)

    stream = spark.readStream.schema(schema).options(**source_options).parquet(stream_path(source))
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if finish:
        ingest_ready_runs(wh, runs, matches, stored_movies, finish=True)
