"""Connected components of a link table, by alternating star contraction.

Every pass points neighbours at the smallest id around them, first upward
and then downward, until all that remains is one star per component. Each
pass is two grouped minima and two joins, so no component has to fit
anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import saved


def _pointed(links: DataFrame) -> DataFrame:
    """Links (high, low) with each node's smallest neighbour as ``least``."""
    return links.join(links.groupBy("high").agg(F.min("low").alias("least")), "high")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes of ``links`` (a, b)."""
    ends = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    stars = saved(ends.filter("high > low").distinct(), "links")
    state = None
    while True:
        seen = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state or not seen[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct()
            )
        state = seen
        both = stars.union(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        upward = _pointed(both).filter("low > high").select(
            F.col("low").alias("high"), F.least("high", "least").alias("low")
        ).distinct()
        downward = _pointed(upward)
        stars = saved(
            downward.select(F.col("low").alias("high"), F.col("least").alias("low")).filter("high > low")
            .union(downward.select("high", "least")).distinct(),
            "links",
        )
