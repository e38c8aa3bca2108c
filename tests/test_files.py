"""File readers and writers: shard files, combined rows and registry files round trip."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from marquee.operators.ingest import ingest_runs
from marquee.sources.tables import read_table


def test_ingest_flags_exclude_each_other(spark, sf0001):
    rows = read_table(spark, sf0001, "show_rows")
    with pytest.raises(ValueError):
        ingest_runs(None, rows, rows, rows, rows, granular_only=True, aggregates_only=True)
