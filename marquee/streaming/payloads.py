"""Streaming landing of both feeds' payloads into show rows.

Each micro-batch of payloads is flattened and defaulted, then merged into the
feed's landed table keyed by run and screening, keeping the row that comes
first in payload order (payload id, then positions). A payload that lands
late therefore takes the place it would have had in a batch run, and a
replayed batch changes nothing. Payloads that fail a check are merged into a
quarantine table with their status. The tables have one folder a run, and a
batch rewrites only the runs that it holds payloads of.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import shows
from marquee.operators.landing import MOVIE_PAGE_ORDER, VENUE_PAYLOAD_ORDER, enrich_venue_geo
from marquee.operators.merges import CHANGE_TIE, FIRST, LAST, order_struct
from marquee.sinks.warehouse import Warehouse
from marquee.sources import payloads
from marquee.sources.tables import spread, stream_path

ROW_COLUMNS = (
    "payload_id", "movie", "venue", "chain", "city", "state", "time", "audi", "session_id",
    "total_seats", "sold", "available", "gross", "date_code", "run_id",
)


class Feed(NamedTuple):
    """How one feed's payloads become rows, and where they go."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    flatten: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def landed(self) -> str:
        return f"{self.name}_show_rows"

    @property
    def quarantine(self) -> str:
        return f"{self.name}_quarantine"


def venue_feed(registry: DataFrame) -> Feed:
    """The venue feed, with city and state from ``registry``."""
    def flatten(parsed: DataFrame) -> DataFrame:
        return shows.normalize_show_rows(enrich_venue_geo(payloads.flatten_venue_feed(parsed), registry))

    return Feed("venue", payloads.parse_venue_payloads, flatten, ROW_COLUMNS, VENUE_PAYLOAD_ORDER)


MOVIE_FEED = Feed(
    "movie", payloads.parse_movie_pages, payloads.flatten_movie_feed,
    (*ROW_COLUMNS, "district_movie_id", "district_venue_id", "language"), MOVIE_PAGE_ORDER,
)


def _staged(wh: Warehouse, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once and read back, so that a merge moves no payload bodies and parses none again."""
    path = wh.path(f"_landing/{name}")
    rows.write.mode("overwrite").parquet(path)
    return wh.spark.read.schema(rows.schema).parquet(path)


def land_batch(wh: Warehouse, parsed: DataFrame, feed: Feed, batch_id: int) -> None:
    """Merge one batch of parsed payloads into the feed's landed rows and quarantine."""
    bad = parsed.where(F.col("status") != "ok").select("payload_id", "run_id", "status", "landed_at")
    bad = _staged(wh, bad, f"{feed.quarantine}/batch={batch_id}")
    o = order_struct("payload_id", tie=CHANGE_TIE)
    wh.merge(
        feed.quarantine, bad.withColumns({FIRST: o, LAST: o}), ["run_id", "payload_id"], ["status", "landed_at"],
        partition_by=["run_id"],
    )
    rows = feed.flatten(parsed).select(*dict.fromkeys((*feed.columns, *feed.order)))
    rows = _staged(wh, rows, f"{feed.landed}/batch={batch_id}")
    order = order_struct(*feed.order, tie=CHANGE_TIE)
    keyed = rows.select(*feed.columns, order.alias(FIRST), order.alias(LAST))
    keys = ["run_id", *shows.SCREENING_KEY]
    wh.merge(feed.landed, keyed, keys, [], keep=[c for c in feed.columns if c not in keys], partition_by=["run_id"])


def stream_payloads(
    spark: SparkSession,
    source: str,
    schema,
    wh: Warehouse,
    feed: Feed,
    source_options: Mapping[str, str] = MappingProxyType({}),
    checkpoint: str | None = None,
) -> None:
    """Land every payload of the table at ``source``, a file or a folder of part files (``trigger(availableNow=True)``)."""
    checkpoint = checkpoint or f"{wh.root}/_checkpoints/{feed.name}_payloads"

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(wh, feed.parse(spread(batch)), feed, batch_id)

    stream = spark.readStream.schema(schema).options(**source_options).parquet(stream_path(source))
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
