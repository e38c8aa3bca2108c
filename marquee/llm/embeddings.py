"""Near duplicates among embeddings through product quantisation.

Vectors live in coarse lists around centroids, as residual codes per
subspace. A query visits every list that can hold a close vector, estimates
all cosines there from lookup tables, and computes the exact cosine of what
is left. How far an estimate can be off is known per vector, so no pair is
lost to the codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import saved, table
from marquee.llm.components import components
from marquee.session import ship_package

SIMILARITY = 0.9
# Vectors that centroids and codebooks are fitted on, at most; all vectors are indexed.
SAMPLE = 20_000
SUBSPACES, CODES = 8, 64
# Members of a list, and queries that visit it, that meet in one task.
LIST_BLOCK = 4000
QUERY_BLOCK = 16_000
NARROW = 1e-6
# The same for cosines in single precision.
SINGLE = 1e-5


def _means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spread starting points."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        count = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


@dataclass
class Quantiser:
    """Coarse centroids of unit length and one codebook of residuals per subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centroids = _means(sample, lists)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        residual = sample - centroids[np.argmax(sample @ centroids.T, axis=1)]
        cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        codebooks = [_means(residual[:, a:b], CODES) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return cls(centroids, codebooks, cuts)

    def spans(self) -> Iterator[tuple[slice, np.ndarray]]:
        for a, b, book in zip(self.cuts[:-1], self.cuts[1:], self.codebooks, strict=True):
            yield slice(a, b), book

    def encode(self, vectors: np.ndarray, home: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors of one list, and how far each is from what its codes say."""
        residual = vectors - self.centroids[home]
        codes = np.column_stack([_nearest(residual[:, s], book) for s, book in self.spans()])
        told = np.column_stack([book[codes[:, i]] for i, (_, book) in enumerate(self.spans())])
        return codes, np.linalg.norm(residual - told, axis=1)

    def estimates(self, queries: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Cosines of every coded vector (rows) with every query, from one lookup table per subspace."""
        total = np.repeat((queries @ self.centroids[home])[None].astype(np.float32), len(codes), axis=0)
        for i, (s, book) in enumerate(self.spans()):
            total += (book @ queries[:, s].T).astype(np.float32)[codes[:, i]]
        return total

    def visits(self, queries: np.ndarray, home: np.ndarray, spread: np.ndarray, similarity: float) -> np.ndarray:
        """Which lists can hold a vector of the given cosine with each query.

        A vector belongs to the centroid closest to it, so one that lies
        beyond the border between two lists is at least as far from the
        query as the border is. ``spread`` holds the smallest and largest
        angle between each centroid and its members; a query further outside
        that ring than the angle asked for has no partner there.
        """
        reach, wide = np.sqrt(2 - 2 * similarity), np.arccos(similarity) + NARROW
        cosines = queries @ self.centroids.T
        apart = np.linalg.norm(self.centroids[:, None] - self.centroids[home][None], axis=2).T
        near = cosines[np.arange(len(home)), home][:, None] - cosines <= reach * apart + NARROW
        angle = np.arccos(np.clip(cosines, -1, 1))
        return near & (angle >= spread[:, 0] - wide) & (angle <= spread[:, 1] + wide)


def unit_vectors(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(embedding: str) -> F.Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _settle(model):
    """Rows with the list they belong to and their angle to its centroid."""

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                cosines = unit_vectors(part["embedding"]) @ model.value.centroids.T
                yield part.assign(home=np.argmax(cosines, axis=1), angle=np.arccos(np.clip(cosines.max(axis=1), -1, 1)))

    return settle


def _deal(model, spread: np.ndarray, similarity: float):
    """Rows that put every vector in its list and, as a query, in the lists it has to visit.

    Of two lists only one sends its vectors to the other, by turns, so that
    every pair meets once and no list gets all the visits.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                home = part["home"].to_numpy()
                query, visited = np.nonzero(model.value.visits(unit_vectors(part["embedding"]), home, spread, similarity))
                own = home[query]
                sent = (own == visited) | ((own < visited) == ((own + visited) % 2 == 0))
                yield part.assign(list=home, member=True)
                for some in np.array_split(np.flatnonzero(sent), 1 + sent.sum() // 10_000):
                    yield part.iloc[query[some]].assign(list=visited[some], member=False)

    return deal


def _cells(dealt: DataFrame) -> DataFrame:
    """Members and queries of each list in blocks, so that every two blocks meet in a cell of bounded size."""
    blocks = dealt.groupBy("list").agg(
        F.ceil(F.count_if("member") / LIST_BLOCK).alias("blocks"), F.ceil(F.count_if(~F.col("member")) / QUERY_BLOCK).alias("query_blocks")
    )

    def places(own: F.Column, count: str) -> F.Column:
        """One block for rows of the kind that is cut up, all blocks for the others."""
        every = F.sequence(F.lit(0).cast("long"), F.greatest(F.col(count), F.lit(1)) - 1)
        return F.explode(F.when(own, F.array(F.pmod(F.xxhash64("vec_id"), F.col(count)))).otherwise(every))

    cut = dealt.join(blocks, "list").withColumn("block", places(F.col("member"), "blocks"))
    return cut.withColumn("query_block", places(~F.col("member"), "query_blocks")).drop("blocks", "query_blocks")


def _compare(model, similarity: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Linked copies per vector of one cell, and links that join all that are connected there."""
        home, member = int(group["list"].iloc[0]), group["member"].to_numpy()
        members, queries = group[member].sort_values("vec_id"), group[~member]
        if not len(members) or not len(queries):
            return pd.DataFrame({"vec_id": [], "copies": [], "linked": []}).astype("int64")
        known, weight = members["vec_id"].to_numpy(), members["copies"].to_numpy()
        vectors, asked = unit_vectors(members["embedding"]), unit_vectors(queries["embedding"])
        codes, off = model.value.encode(vectors, home)
        bound, single = (similarity - SINGLE - off).astype(np.float32)[:, None], vectors.astype(np.float32)
        label = np.arange(len(known))
        ids, found, first = queries["vec_id"].to_numpy(), np.zeros(len(queries), np.int64), np.full(len(queries), -1)
        # Members of the same list ask too; those of other lists are not visited in return.
        returned = np.where(queries["home"] != home, queries["copies"], 0).astype(np.int64)
        back = np.zeros(len(known), np.int64)
        for at in range(0, len(ids), 256):
            part = asked[at:at + 256]
            likely = model.value.estimates(part, codes, home) >= bound
            rows = np.flatnonzero(likely.any(axis=1))
            close = single[rows] @ part.astype(np.float32).T >= similarity - SINGLE
            row, query = np.nonzero(close & likely[rows])
            row = rows[row]
            exact = np.einsum("ij,ij->i", vectors[row], part[query]) >= similarity
            exact &= known[row] != ids[at + query]
            row, query = row[exact], at + query[exact]
            np.add.at(found, query, weight[row])
            np.add.at(back, row, returned[query])
            order = np.lexsort((row, query))
            row, query = row[order], query[order]
            for hit in np.split(row, np.flatnonzero(np.diff(query)) + 1) if len(row) else []:
                for other in np.unique(label[hit])[1:]:
                    label[label == other] = label[hit].min()
            asking, at_first = np.unique(query, return_index=True)
            first[asking] = row[at_first]
        some, told = first >= 0, (back > 0) | (label != np.arange(len(known)))
        return pd.DataFrame({
            "vec_id": np.r_[ids[some], known[told]], "copies": np.r_[found[some], back[told]],
            "linked": np.r_[known[label[first[some]]], known[label[told]]],
        })

    return compare


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked if their cosine reaches ``similarity``. Equal
    vectors are compared once and counted with their number. Vectors that
    are null, zero, or hold null or non-finite numbers link with nothing.
    Vectors of different lengths have no cosine, so each length that occurs
    is searched for itself. An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding")
    usable = rows.filter(_usable("embedding"))
    lengths = sorted(r[0] for r in usable.select(F.size("embedding")).distinct().collect())
    alone = rows.filter(~_usable("embedding")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    return reduce(DataFrame.union, [_linked(usable.filter(F.size("embedding") == n), similarity) for n in lengths] + [alone])


def _linked(usable: DataFrame, similarity: float) -> DataFrame:
    """``near_vectors`` for usable vectors of one length."""
    spark = usable.sparkSession
    classes = saved(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    sample = classes.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()
    # Vectors are stored once per list they visit, so lists that fit in a block are not cut finer.
    count = classes.count()
    lists = max(1, min(int(np.sqrt(count) / 2), 2 * count // LIST_BLOCK))
    model = spark.sparkContext.broadcast(Quantiser.fit(unit_vectors(sample["embedding"]), lists))
    columns = "embedding array<float>, vec_id long, copies long, home long, angle double"
    settled = saved(classes.mapInPandas(_settle(model), columns), "settled")
    spread = np.full((lists, 2), [np.inf, -np.inf])  # an empty list is out of reach
    for row in settled.groupBy("home").agg(F.min("angle").alias("least"), F.max("angle").alias("most")).collect():
        spread[row["home"]] = row["least"], row["most"]
    dealt = saved(settled.mapInPandas(_deal(model, spread, similarity), f"{columns}, list long, member boolean").drop("angle"), "lists")
    links = saved(
        _cells(dealt).groupBy("list", "block", "query_block").applyInPandas(_compare(model, similarity), "vec_id long, copies long, linked long"),
        "vector-links",
    )
    counts = links.groupBy("vec_id").agg(F.sum("copies").alias("others"))
    joined = components(links.select(F.col("vec_id").alias("a"), F.col("linked").alias("b"))).withColumnRenamed("node", "vec_id")
    result = (
        classes.join(counts, "vec_id", "left").join(joined, "vec_id", "left")
        .select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    )
    return usable.join(result, "embedding").select(
        "vec_id", "n_links", "component_id", (F.col("component_id") == F.col("vec_id")).alias("kept")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all rows of ``embeddings``; see ``near_vectors``."""
    return near_vectors(table(spark, folder, "embeddings"))
