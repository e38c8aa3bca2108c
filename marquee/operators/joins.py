"""Joins of large fact tables to dimension tables.

One plan serves all sizes: the optimizer and adaptive execution choose
between a broadcast and a shuffle from measured bytes, and split partitions
that a frequent (or null) key makes too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(facts: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``facts`` to a dimension whose keys are unique."""
    return facts.join(dim, list(keys), how)
