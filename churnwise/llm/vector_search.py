"""Exact top-k search by inner product with a pivot-distance index.

Every vector is filed under its nearest pivot, in order of distance from it, and belongs to an
annulus: a range of such distances. By the triangle inequality no vector of an annulus is nearer
to the query than their distances to the pivot differ, which bounds its inner product. Queries
are sent only to annuli that can reach their k-th best score among some sampled vectors. There
they look at narrower rings, the most promising first, as long as these can reach the k-th best
score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.common import ship_code

PIVOTS = 64
SEEDS = 1000  # vectors whose scores give each query a first k-th best
RING = 256
CELL = 4096  # vectors of one pivot that are kept, and compared, together
QUERY_BLOCK = 256
OPEN_BLOCKS = 64  # blocks of queries whose best a task holds at a time
SEEDS_PER_ANNULUS = 4
NO_SCORE = np.iinfo(np.int64).min
LARGEST_EXACT = 2.0**53

KEYED_SCHEMA = "vec_id long, annulus int, distance double, norm double, vector binary"
CELL_SCHEMA = "annulus int, ids binary, distances binary, vectors binary"
BLOCK_SCHEMA = "annulus int, query_ids binary, queries binary"
SCORE_SCHEMA = "query_id long, vec_id long, score long"


def scaled(embedding: np.ndarray | None, scale: int, width: int) -> np.ndarray | None:
    """floor(scale * x) of every component, padded with zeros; None if any is not a finite number."""
    if embedding is None:
        return None
    values = np.floor(np.asarray(embedding, dtype=np.float64) * scale)
    if not np.all(np.abs(values) < 2.0**62):  # also false for NaN
        return None
    return np.pad(values, (0, width - len(values))).astype(np.int64)


def scores_of(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products of each query with each vector."""
    reach = np.abs(queries).max(initial=0) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if reach < LARGEST_EXACT:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, NO_SCORE + 1, np.iinfo(np.int64).max).astype(np.int64)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors.astype(np.float64) ** 2).sum(axis=1)


def highest_scores(norms: np.ndarray, away: np.ndarray, low: np.ndarray, high: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """Bound on the inner product of each query with each range of vectors.

    A query has a squared norm and a distance `away` from the pivot of each range; a range has
    the least and greatest distance of its vectors from that pivot, and their largest squared norm.
    """
    gap = np.maximum(0, np.maximum(low - away, away - high))
    # <q, x> = (|q|^2 + |x|^2 - |q - x|^2) / 2, with room for rounding.
    return (norms[:, None] + largest - gap**2) / 2 + 1 + 1e-9 * (norms[:, None] + largest)


class Annuli:
    """Ranges of distances from pivots, cut at the distances of sampled vectors."""

    def __init__(self, pivots: np.ndarray, seeds: np.ndarray) -> None:
        self.pivots = pivots
        near, distance = self.nearest(seeds)
        self.cuts = [np.unique(distance[near == p])[SEEDS_PER_ANNULUS::SEEDS_PER_ANNULUS] for p in range(len(pivots))]
        self.first = np.cumsum([0] + [len(c) + 1 for c in self.cuts])
        self.pivot_of = np.repeat(np.arange(len(pivots)), np.diff(self.first))
        self.low, self.high, self.largest = (np.full(len(self.pivot_of), v) for v in (np.inf, -np.inf, -np.inf))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each vector and the distance from it."""
        squares = np.stack([squared_norms(vectors - p) for p in self.pivots], axis=1)
        near = squares.argmin(axis=1)
        return near, np.sqrt(squares[np.arange(len(vectors)), near])

    def of(self, near: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return np.array([self.first[p] + np.searchsorted(self.cuts[p], d, side="right") for p, d in zip(near, distance)], dtype=np.int64)

    def measure(self, filed: DataFrame) -> None:
        """Take the extent of each annulus from the filed vectors; empty ones stay out of reach."""
        for r in filed.groupBy("annulus").agg(F.min("distance"), F.max("distance"), F.max("norm")).collect():
            self.low[r[0]], self.high[r[0]], self.largest[r[0]] = r[1:]

    def within_reach(self, queries: np.ndarray, to_reach: np.ndarray) -> np.ndarray:
        """For each query and annulus, whether a vector of it may have the score to reach."""
        away = np.sqrt(np.stack([squared_norms(queries - p) for p in self.pivots], axis=1))[:, self.pivot_of]
        held = np.isfinite(self.largest)
        reach = np.zeros(away.shape, dtype=bool)
        bound = highest_scores(squared_norms(queries), away[:, held], self.low[held], self.high[held], self.largest[held])
        reach[:, held] = bound >= to_reach[:, None]
        return reach


def scores_to_reach(ids: np.ndarray, queries: np.ndarray, k: int, seed_ids: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The k-th best score of each query among the seeds, which are vectors of the table."""
    scores = np.where(ids[:, None] == seed_ids[None, :], NO_SCORE, scores_of(queries, seeds))
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), NO_SCORE)


class Best:
    """The k best (score, vec_id) of each query of a block so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, seed_ids: np.ndarray, seeds: np.ndarray) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = squared_norms(queries)
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.found = np.zeros((len(ids), k), dtype=np.int64)
        self.floor = scores_to_reach(ids, queries, k, seed_ids, seeds)

    def to_reach(self) -> np.ndarray:
        return np.maximum(self.floor, self.scores[:, -1])

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = scores_of(self.queries[rows], vectors)
        scores[self.ids[rows][:, None] == ids[None, :]] = NO_SCORE
        good = (scores >= self.to_reach()[rows][:, None]) & (scores != NO_SCORE)
        for row, line, mask in zip(rows[good.any(axis=1)], scores[good.any(axis=1)], good[good.any(axis=1)]):
            all_scores = np.concatenate([self.scores[row], line[mask]])
            all_ids = np.concatenate([self.found[row], ids[mask]])
            order = np.lexsort((all_ids, ~all_scores))[: self.k]  # ~ reverses the order of integers
            self.scores[row], self.found[row] = all_scores[order], all_ids[order]

    def expand(self, pivot: np.ndarray, ids: np.ndarray, distances: np.ndarray, vectors: np.ndarray) -> None:
        """Look at a cell ring by ring, as long as a ring may hold a better vector."""
        starts = np.arange(0, len(ids), RING)
        low, high = distances[starts], distances[np.minimum(starts + RING, len(ids)) - 1]
        largest = np.maximum.reduceat(squared_norms(vectors), starts)
        bound = highest_scores(self.norms, np.sqrt(squared_norms(self.queries - pivot))[:, None], low, high, largest)
        for ring in np.argsort(-bound.max(axis=0), kind="stable"):
            rows = np.flatnonzero(bound[:, ring] >= self.to_reach())
            if len(rows):
                part = slice(starts[ring], starts[ring] + RING)
                self.add(rows, ids[part], vectors[part])

    def rows(self) -> pd.DataFrame:
        row, column = np.nonzero(self.scores != NO_SCORE)
        return pd.DataFrame({"query_id": self.ids[row], "vec_id": self.found[row, column], "score": self.scores[row, column]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest integer inner products of each query.

    Both tables have vec_id and embedding. Components become floor(scale * x). Rows of the
    query's own vec_id are no candidates; ties go to the smaller vec_id; with fewer than k
    candidates all are returned. Vectors that are null, lack an id, or hold null or
    non-finite components take no part. Shorter vectors are padded with zeros. The result
    is exact: pivots and seeds, at most 1,000 vectors, only decide what can be skipped.
    """
    ship_code(__name__)
    usable = "vec_id IS NOT NULL AND embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x))"
    vectors, queries = (t.select(F.col("vec_id").cast("long"), "embedding").where(usable) for t in (vectors, queries))
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    sample = vectors.where(F.size("embedding") > 0).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SEEDS).collect()
    seeds = [(r.vec_id, v) for r in sample if (v := scaled(r.embedding, scale, width)) is not None]
    seed_ids = np.array([i for i, _ in seeds], dtype=np.int64)
    seed_vectors = np.array([v for _, v in seeds], dtype=np.int64).reshape(len(seeds), width)
    pivots = np.unique(seed_vectors, axis=0)[:: max(1, len(seeds) // PIVOTS)] if seeds else np.zeros((1, width), dtype=np.int64)

    annuli = Annuli(pivots, seed_vectors)

    def file_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, v) for i, e in zip(batch["vec_id"], batch["embedding"]) if (v := scaled(e, scale, width)) is not None]
            if rows:
                data = np.array([v for _, v in rows])
                near, distance = annuli.nearest(data)
                yield pd.DataFrame({"vec_id": [i for i, _ in rows], "annulus": annuli.of(near, distance), "distance": distance, "norm": squared_norms(data), "vector": [v.tobytes() for _, v in rows]})

    filed = vectors.mapInPandas(file_vectors, KEYED_SCHEMA)
    annuli.measure(filed)  # at most 1,064 rows

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # in order of annulus and distance
            for annulus, held in batch.groupby("annulus"):
                for start in range(0, len(held), CELL):
                    part = held.iloc[start : start + CELL]
                    packed = [part["vec_id"].to_numpy(np.int64).tobytes(), part["distance"].to_numpy(np.float64).tobytes(), b"".join(part["vector"])]
                    yield pd.DataFrame([[annulus, *packed]], columns=["annulus", "ids", "distances", "vectors"])

    def query_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # in order of annulus, so that the queries of a block have much in common
            for start in range(0, len(batch), QUERY_BLOCK):
                part = batch.iloc[start : start + QUERY_BLOCK]
                ids, packed = part["vec_id"].to_numpy(np.int64), b"".join(part["vector"])
                block = np.frombuffer(packed, dtype=np.int64).reshape(len(ids), width)
                reach = annuli.within_reach(block, scores_to_reach(ids, block, k, seed_ids, seed_vectors))
                for annulus in np.flatnonzero(reach.any(axis=0)):
                    yield pd.DataFrame([[annulus, ids.tobytes(), packed]], columns=["annulus", "query_ids", "queries"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[bytes, Best] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.query_ids not in best:
                    if len(best) == OPEN_BLOCKS:
                        yield best.pop(next(iter(best))).rows()
                    ids = np.frombuffer(row.query_ids, dtype=np.int64)
                    block = np.frombuffer(row.queries, dtype=np.int64).reshape(len(ids), width)
                    best[row.query_ids] = Best(ids, block, k, seed_ids, seed_vectors)
                ids = np.frombuffer(row.ids, dtype=np.int64)
                data = np.frombuffer(row.vectors, dtype=np.int64).reshape(len(ids), width)
                best[row.query_ids].expand(pivots[annuli.pivot_of[row.annulus]], ids, np.frombuffer(row.distances), data)
        for found in best.values():
            yield found.rows()

    order = ["annulus", "distance", "vec_id"]
    index = filed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(cells, CELL_SCHEMA)
    asked = queries.dropDuplicates(["vec_id"]).mapInPandas(file_vectors, KEYED_SCHEMA)
    blocks = asked.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(query_blocks, BLOCK_SCHEMA)
    # Blocks repeat for each annulus: small when compressed, yet too large to broadcast.
    found = index.join(blocks.hint("merge"), "annulus").mapInPandas(search, SCORE_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
