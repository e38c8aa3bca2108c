"""Session log, nationwide totals, charts, title matches and raw ingest, against plain replays of their rules."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators import sessions
from marquee.operators import shows as rules
from marquee.operators.ingest import ingest_runs, reconcile_matches
from marquee.plans import ingest
from marquee.sinks.warehouse import Warehouse
from tests.compare import _norm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def norm(rows):
    return Counter(tuple(_norm(v, 6) for v in r) for r in rows)


def test_one_cinema_is_looked_up_without_reading_the_others(spark, sf0001, scratch):
    wh = ingest.replay(spark, sf0001, tables=[sessions.SESSION_LOG], warehouse=Warehouse(spark, f"{scratch}/log-{uuid.uuid4().hex[:8]}"))
    everything = sessions.session_log(wh)
    venue = everything.groupBy("venue").count().orderBy(F.desc("count"), "venue").first().venue
    found = sessions.venue_sessions(wh, venue)
    assert norm(found.collect()) == norm(everything.where(F.col("venue") == venue).collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(venue_group" in plan
    files = {f.rpartition("venue_group=")[2][0] for f in found.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert len(files) == 1


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, "source string, district_movie_id string, movie string, language string")
