"""Near-duplicate documents by bottom-k sketches.

One hash function orders all shingles; a document's sketch is its smallest
values. Inverted lists of retained values bring together documents that
share some, the overlap of two sketches estimates how alike the documents
are, and full shingle sets decide. Documents with the same set are one
class from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import let, saved, table, words
from marquee.llm.components import components
from marquee.session import ship_package

SIMILARITY = 80  # per cent
RETAINED = 32
# Members of one inverted list that are compared in one go.
BLOCK = 4000
# Estimated similarity from which sets are compared. A pair at the threshold falls below it twice in ten million.
ESTIMATE = 0.4
# Fills sketches of fewer values; larger than all of them.
NO_VALUE = 2**31 - 1
# Shingles of one family that meet in a task.
FAMILY_SHINGLES = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingles(text: Column, size: int) -> Column:
    """Sorted distinct hashes of the text's runs of ``size`` words; a shorter text is one run, an empty one none."""
    hashed = F.transform(words(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        many = F.transform(
            F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size)))
        )
        few = F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<long>"))
        return F.array_sort(F.array_distinct(F.when(F.size(h) >= size, many).otherwise(few)))

    return let(hashed, runs)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, two hashes that name its set, and the ``RETAINED`` smallest values."""
    sets = docs.select("doc_id", shingles(F.col("text"), size).alias("s"))
    return sets.select(
        "doc_id", F.size("s").cast("long").alias("n_shingles"),
        F.xxhash64("s").alias("set_hash"), F.xxhash64(F.lit(size), "s").alias("set_check"),
        F.slice("s", 1, RETAINED).alias("retained"),
    )


def _alike(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of two sketch arrays are alike enough, judged by the smallest ``RETAINED`` values of their union."""
    both = np.sort(np.concatenate([left, right], axis=1), axis=1)
    twice = both[:, 1:] == both[:, :-1]
    rank = np.arange(1, both.shape[1]) + 1 - np.cumsum(twice, axis=1)  # of each value among the distinct ones
    counted = (both[:, 1:] != NO_VALUE) & (rank <= RETAINED)
    common = (twice & counted).sum(axis=1)
    return common >= ESTIMATE * (1 + (~twice & counted).sum(axis=1))


def _reached(n: int, linked) -> np.ndarray:
    """Component of each of ``n`` items; ``linked(some, others)`` says which others link with any of some."""
    label, rest = np.full(n, -1), np.arange(n)
    while len(rest):
        front, rest = rest[:1], rest[1:]
        first = front[0]
        label[first] = first
        while len(front) and len(rest):
            hit = linked(front, rest)
            front, rest = rest[hit], rest[~hit]
            label[front] = first
    return label


def _sketch_matrix(retained: pd.Series) -> np.ndarray:
    """Sketches as rows of ``RETAINED`` numbers."""
    rows = np.full((len(retained), RETAINED), NO_VALUE, np.int32)
    for row, values in zip(rows, retained, strict=True):
        row[:len(values)] = values
    return rows


def _families(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between members of inverted lists whose sketches overlap; the lists arrive in order."""
    rest = None
    for batch in _with_end(batches):
        last = batch is None
        rows = rest if last else (batch if rest is None else pd.concat([rest, batch], ignore_index=True))
        if rows is None or not len(rows):
            continue
        keys = rows[["key", "part"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        if not last:  # the last list may go on in the next batch
            rest, rows = rows.iloc[starts[-1]:], rows.iloc[:starts[-1]]
            starts = starts[:-1]
        if not len(rows):
            continue
        yield _list_links(rows["doc_id"].to_numpy(), _sketch_matrix(rows["retained"]), np.r_[starts, len(rows)])


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _list_links(docs: np.ndarray, sketch: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
    """Links inside the lists between ``bounds``: all alike pairs of short lists, one star per family of long ones."""
    found = []
    sizes = np.diff(bounds)
    place = np.arange(len(docs)) - np.repeat(bounds[:-1], sizes)
    short = np.repeat(sizes <= 64, sizes)
    for gap in range(1, min(64, int(sizes.max()))):
        right = np.flatnonzero(short & (place >= gap))
        for at in range(0, len(right), 20_000):
            b = right[at:at + 20_000]
            hit = _alike(sketch[b - gap], sketch[b])
            found.append((docs[b - gap][hit], docs[b][hit]))
    for start, end in zip(bounds[:-1][sizes > 64], bounds[1:][sizes > 64], strict=True):
        own = sketch[start:end]

        def linked(some: np.ndarray, others: np.ndarray, own: np.ndarray = own) -> np.ndarray:
            hit = np.zeros(len(others), bool)
            for one in some:
                left = np.flatnonzero(~hit)
                if not len(left):
                    break
                hit[left] = _alike(np.broadcast_to(own[one], (len(left), RETAINED)), own[others[left]])
            return hit

        label = _reached(end - start, linked)
        found.append((docs[start:end], docs[start:end][label]))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (docs[:0], docs[:0])
    return pd.DataFrame({"a": a, "b": b})[a != b].drop_duplicates()


def inverted_lists(classes: DataFrame) -> DataFrame:
    """``doc_id`` and ``key`` of the lists in which alike sketches meet.

    Of its n retained values a document lists the rarest, all but 40 per cent
    (``ESTIMATE``) and one more. Two sketches alike enough share at least 40
    per cent of either's values, so among those listed they share one. Values
    that one document alone retains need no list, and lists of equal
    members count once.
    """
    values = classes.select("doc_id", F.size("retained").alias("n"), F.explode("retained").alias("key"))
    holders = values.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    shared = values.join(holders, "key").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("shared"))
    listed = F.col("n") - F.ceil(F.col("n") * ESTIMATE) + 1
    # Values held by no other document are the rarest of all and take the first places.
    places = F.greatest(listed - (F.col("n") - F.size("shared")), F.lit(0)).cast("int")
    lists = shared.select("doc_id", F.explode(F.slice("shared", F.lit(1), places)).alias("v")).select("doc_id", "v.key")
    members = lists.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("b"),
    ).filter("members > 1")
    distinct = members.groupBy("members", "a", "b").agg(F.min("key").alias("key")).select("key", "members")
    return lists.join(distinct, "key")


def candidate_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) that put documents with alike sketches into one family.

    A long list is cut into blocks, and every two blocks meet, so no pair is parted.
    """
    # The upper half of each value is enough to compare two sketches, and keeps their order.
    short = F.transform("retained", lambda v: F.least(F.shiftright(v, 32), F.lit(NO_VALUE - 1)).cast("int"))
    rows = classes.select("doc_id", short.alias("retained"))
    blocks = F.ceil(F.col("members") / BLOCK)
    met = inverted_lists(classes).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    cells = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "doc_id", "key", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("part")
    )
    full = cells.join(rows, "doc_id")
    ordered = full.repartition("key", "part").sortWithinPartitions("key", "part", "doc_id")
    return ordered.mapInPandas(_families, "a long, b long").distinct()


def _matching(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """Component of each set, linking those whose exact similarity reaches ``similarity`` per cent."""
    sizes = np.array([len(s) for s in sets])
    values, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = count[code] > 1
    owner, code = owner[shared], code[shared]
    order = np.argsort(code, kind="stable")
    by_value, starts = owner[order], np.r_[0, np.cumsum(np.bincount(code, minlength=len(values)))]
    first = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(sets)))]

    def linked(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(sets), bool)
        for one in some:
            mine = code[first[one]:first[one + 1]]
            holders = [by_value[starts[v]:starts[v + 1]] for v in mine]
            if holders:
                common = np.bincount(np.concatenate(holders), minlength=len(sets))
                hit |= 100 * common >= similarity * (sizes + sizes[one] - common)
            if hit[others].all():
                break
        return hit[others]

    return _reached(len(sets), linked)


def confirmed_links(docs: DataFrame, families: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links (a, b) that join all members of a family connected by similar full sets.

    A family with many shingles is cut into blocks, and every two blocks
    meet in a task of their own, so no link between them is lost.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        docs = group["doc_id"].to_numpy()
        label = docs[_matching(list(group["s"]), similarity)]
        return pd.DataFrame({"a": docs, "b": label})[docs != label]

    blocks = families.groupBy("component").agg(F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES).alias("blocks"))
    member = families.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    # Families grow with the corpus, so they are never broadcast to the texts, not even while they are few.
    sets = docs.select("doc_id", "text").join(member.hint("merge"), "doc_id").select(
        "doc_id", "component", "block", "blocks", shingles(F.col("text"), size).alias("s")
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = sets.withColumn("other", other).select(
        "doc_id", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "s"
    )
    return cells.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, size: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of ``size``-word shingles share at
    least ``similarity`` per cent of their union; a component is named after
    its smallest id, which is the one kept. Null and empty texts link with
    nothing; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sketch = saved(sketches(docs, size), "sketches")
    filled = sketch.filter("n_shingles > 0")
    named = ["n_shingles", "set_hash", "set_check"]
    classes = saved(
        filled.groupBy(named).agg(F.min(F.struct("doc_id", "retained")).alias("r")).select(*named, "r.*"), "classes"
    )
    families = components(candidate_links(classes)).withColumnRenamed("node", "doc_id")
    families = saved(families.join(classes.select("doc_id", "n_shingles"), "doc_id"), "families")
    joined = components(confirmed_links(docs, families, size, similarity)).withColumnRenamed("node", "first")
    names = classes.withColumnRenamed("doc_id", "first").select(*named, "first").join(joined, "first", "left")
    found = sketch.drop("retained").join(names, named, "left")
    component = F.coalesce("component", "first", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all ``documents`` on two-word shingles; see ``near_copies``."""
    return near_copies(table(spark, folder, "documents"), size=2)
