"""Keyed merges of changes into stored tables.

Applying batches of changes one after another, where a new key inserts the
whole row and an existing key overwrites only the listed columns, equals
one grouped pass over the stored rows and all changes together:

- the kept columns come from the earliest row of the key (``min_by`` on the
  row's first-applied order), so a stored row keeps its first values;
- the updated columns come from the latest row (``max_by`` on the row's
  last-applied order), nulls included.

Stored rows carry the order at which their kept and updated values were
applied, so replaying a batch, or applying batches out of order, gives the
same table. The pass is one aggregation with map-side partial results, so
a hot key is cut down before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST = "_first_order"
LAST = "_last_order"

# At equal order a stored row keeps its first values and an incoming change
# overwrites the updated ones.
STORED_TIE = 0
CHANGE_TIE = 1
# First values of a stored row whose own run may be merged again: the run's new rows come first.
RESTORED_TIE = 2


def order_struct(*cols: str | Column, tie: int) -> Column:
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.struct(*[p.alias(f"o{i}") for i, p in enumerate(parts)], F.lit(tie).alias("tie"))


def keyed_merge(
    stored: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Merge ``changes`` into ``stored`` by ``keys``.

    Both inputs carry the data columns plus ``_first_order`` and
    ``_last_order`` (orderable structs built with ``order_struct``). The
    result has one row per key with the same columns and orders.
    """
    cols = [*keys, *keep, *update, FIRST, LAST]
    rows = changes.select(*cols)
    if stored is not None:
        rows = stored.select(*cols).unionByName(rows)
    aggs = [F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST)]
    if update:
        aggs.insert(0, F.max_by(F.struct(*update), F.col(LAST)).alias("_u"))
    if keep:
        aggs.insert(0, F.min_by(F.struct(*keep), F.col(FIRST)).alias("_k"))
    merged = rows.groupBy(*keys).agg(*aggs)
    out = [*keys, *([F.col(f"_k.{c}") for c in keep]), *[F.col(f"_u.{c}") for c in update], FIRST, LAST]
    return merged.select(*out)


def upsert(
    target: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Generic upsert of one batch: within ``changes`` the last row per key in
    ``order`` wins; new keys insert that whole row, existing keys overwrite
    only ``update``.

    The data columns are those of ``target`` (of ``changes`` when there is no
    target); ``changes`` may carry extra columns used only in ``order``.
    Incoming nulls overwrite. Empty ``changes`` leave ``target`` unchanged.
    """
    cols = target.columns if target is not None else changes.columns
    keep = [c for c in cols if c not in keys and c not in update]
    o = order_struct(*order, tie=CHANGE_TIE)
    values = [c for c in cols if c not in keys]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), o).alias("_row"), F.max(o).alias(FIRST))
    staged = last.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values], FIRST).withColumn(LAST, F.col(FIRST))
    stored = None
    if target is not None:
        fields = staged.schema[FIRST].dataType.fields
        floor = F.struct(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields[:-1]], F.lit(STORED_TIE).alias("tie")
        )
        stored = target.select(*cols).withColumns({FIRST: floor, LAST: floor})
    return keyed_merge(stored, staged, keys, update, keep).select(*cols)
