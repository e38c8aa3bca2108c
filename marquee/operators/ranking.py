"""Dense 1-based positions within groups without a single-task window.

A window ``row_number()`` partitioned by a group sends the whole group to one
task, which fails when one group holds a large share of the rows. Here rows
are range-partitioned on (group, order), numbered inside each partition, and
each partition's starting offset per group comes from a table with one row
per (partition, group) pair, which is bounded by partitions plus groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: position from 1 within each group in ``order``.

    ``order`` must make rows unique within a group so ranks are repeatable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*_cols(groups), *_cols(order)]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Row ids are consecutive within a partition; the numbered rows are
    # checkpointed so both uses below see the same numbers even if a stage reruns.
    numbered = (
        ranged.withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    pieces = numbered.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = numbered.join(offsets.select("_part", *groups, "_offset", "_first_id"), ["_part", *groups])
    rank = F.col("_offset") + (F.col("_row_id") - F.col("_first_id")) + 1
    return joined.withColumn(rank_col, rank.cast("long")).drop("_row_id", "_part", "_offset", "_first_id")
