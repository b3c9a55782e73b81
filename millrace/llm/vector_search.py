"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards, and every shard builds a ball tree.  A ball with
centre c and radius r holds no vector whose inner product with a query q exceeds
q.c + |q| r.  Branch and bound visits the ball with the higher bound first and
skips balls that can't reach the query's current kth score.  Queries search
their own shard first and take the kth score found there to all other shards.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import pick, read_table, stored

SHARD_ROWS = 50_000
LEAF_ROWS = 128
SCALE = 1024
# Stands for a result that isn't there yet.
NO_SCORE = np.iinfo(np.int64).min


class BallTree:
    """Vectors in tree order, and the balls over them, children at 2 i + 1 and 2 i + 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, spans: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> None:
        self.ids, self.vectors, self.spans, self.centres, self.radii = ids, vectors, spans, centres, radii

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        """Halve the vectors along the line between two far ones until few are left."""
        depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_ROWS))))
        order, nodes = np.arange(len(ids)), 2 ** (depth + 1) - 1
        spans, centres, radii = np.zeros((nodes, 2), int), np.zeros((nodes, vectors.shape[1])), np.zeros(nodes)
        spans[0] = 0, len(ids)
        for node in range(nodes):
            start, end = spans[node]
            own = vectors[order[start:end]]
            centres[node] = own.mean(axis=0)
            distance = np.linalg.norm(own - centres[node], axis=1)
            radii[node] = distance.max()
            if 2 * node + 2 < nodes:
                far = own[distance.argmax()]
                other = own[np.linalg.norm(own - far, axis=1).argmax()]
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(own @ (other - far), middle)]
                spans[2 * node + 1], spans[2 * node + 2] = (start, start + middle), (start + middle, end)
        return cls(ids[order], vectors[order], spans, centres, radii)

    def search(self, best: Best) -> None:
        """Improve the queries' best results by this tree's vectors."""
        exact = max(np.abs(self.vectors).max(initial=0), 1) * max(np.abs(best.vectors).max(initial=0), 1) * self.vectors.shape[1] < 2**53
        lengths = np.linalg.norm(best.vectors, axis=1)

        def bounds(node: int, which: np.ndarray) -> np.ndarray:
            bound = best.vectors[which] @ self.centres[node] + lengths[which] * self.radii[node]
            return bound + 1e-9 * np.abs(bound) + 1e-9 * lengths[which] * (self.radii[node] + np.abs(self.centres[node]).max()) + 1

        def visit(node: int, which: np.ndarray) -> None:
            which = which[bounds(node, which) >= best.scores[which, -1]]
            if not len(which):
                return
            if 2 * node + 2 >= len(self.spans):
                leaf = slice(*self.spans[node])
                kind = np.float64 if exact else np.int64  # whole numbers either way
                best.offer(which, self.ids[leaf], best.vectors[which].astype(kind) @ self.vectors[leaf].astype(kind).T)
                return
            children = 2 * node + 1, 2 * node + 2
            first = bounds(children[0], which) >= bounds(children[1], which)
            for group, path in ((which[first], children), (which[~first], children[::-1])):
                for child in path:
                    visit(child, group)

        if len(self.ids):
            visit(0, np.arange(len(best.ids)))


class Best:
    """Queries with the ids and scores of their best vectors so far, best first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors = ids, vectors
        self.scores, self.found = np.full((len(ids), k), NO_SCORE), np.full((len(ids), k), np.iinfo(np.int64).max)

    def offer(self, which: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new scores of some queries; equal scores go to smaller ids, a query never to itself."""
        scores = np.where(ids == self.ids[which, None], NO_SCORE, scores.astype(np.int64))
        gains = (scores >= self.scores[which, -1:]).any(axis=1)
        which, scores = which[gains], scores[gains]
        all_scores = np.concatenate((self.scores[which], scores), axis=1)
        all_ids = np.concatenate((self.found[which], np.broadcast_to(ids, scores.shape)), axis=1)
        order = np.lexsort((all_ids, ~all_scores))[:, :self.scores.shape[1]]  # highest score first
        self.scores[which] = np.take_along_axis(all_scores, order, axis=1)
        self.found[which] = np.take_along_axis(all_ids, order, axis=1)

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores != NO_SCORE)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(self.found[query, place]),
                                           pa.array(self.scores[query, place])], ["query_id", "vec_id", "score"])


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def finite(vector: str) -> Column:
    """Whether an array column is there and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def top_inner_products(rows: DataFrame, key: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best other vectors for every row that ``is_query`` (over column ``key``) picks.

    Components x count as floor(1024 x).  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product, which must fit a long; equal
    scores rank by ``vec_id``.  Rows without a key, or whose vector is null or
    holds null or non-finite components, take no part.  Shorter vectors count
    as filled up with zeros.  Rows that repeat a key count as candidates each,
    but not for queries of the same key.
    """
    usable = (pick(rows, key=key, vector=vector).filter(F.col("key").isNotNull() & finite("vector"))
              .select(F.col("key").cast("long").alias("key"), "vector", is_query.alias("asks")))
    count, width = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per shard its tree, and its queries with what they found in it."""
        ids, vectors, asks, number = [], [], [], TaskContext.get().partitionId() << 20

        def shard() -> pa.RecordBatch:
            own_ids, own = np.concatenate(ids), np.concatenate(vectors)
            tree = BallTree.build(own_ids, own)
            asking = np.concatenate(asks)
            best = Best(own_ids[asking], own[asking], k)
            tree.search(best)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([_packed(**vars(tree))], pa.binary()),
                 pa.array([_packed(**vars(best))] if len(best.ids) else [None], pa.binary())], ["shard", "tree", "queries"])

        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column(1)).to_numpy()
            table = np.zeros((batch.num_rows, width))
            table[np.arange(width) < sizes[:, None]] = np.floor(SCALE * batch.column(1).flatten().to_numpy().astype(float))
            ids.append(batch.column(0).to_numpy())
            vectors.append(table)
            asks.append(batch.column(2).to_numpy(zero_copy_only=False))
            if sum(map(len, ids)) >= SHARD_ROWS:
                yield shard()
                ids, vectors, asks, number = [], [], [], number + 1
        if sum(map(len, ids)):
            yield shard()

    dealt = usable.repartition(max(1, -(-count // SHARD_ROWS)))
    shards = stored(dealt.mapInArrow(plant, "shard long, tree binary, queries binary"), "vector_shards")
    homes = shards.filter("queries is not null").select(F.col("shard").alias("home"), "queries")
    numbers = [r.shard for r in shards.select("shard").collect()]  # one per 50,000 vectors
    visits = homes.select(F.explode(F.lit(numbers) if numbers else F.array().cast("array<long>")).alias("shard"), "home", "queries")
    # A shard's tree comes first in its task, then one block of queries after the other.
    steps = (shards.select("shard", F.lit(None).cast("long").alias("home"), F.col("tree").alias("data"))
             .unionByName(visits.withColumnRenamed("queries", "data"))
             .repartition(max(1, len(numbers)), "shard").sortWithinPartitions("shard", F.col("home").asc_nulls_first()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for shard, home, data in zip(*(c.to_pylist() for c in batch.columns)):
                arrays = dict(np.load(io.BytesIO(data)))
                if home is None:
                    tree = BallTree(**arrays)
                    continue
                best = Best(arrays["ids"], arrays["vectors"], k)
                if home == shard:  # searched when the tree was built
                    best.scores, best.found = arrays["scores"], arrays["found"]
                else:
                    floor = arrays["scores"][:, -1]
                    best.scores[:] = floor[:, None]
                    tree.search(best)
                    best.scores[best.found == np.iinfo(np.int64).max] = NO_SCORE
                yield best.rows()

    found = steps.mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hundredth embedding the ten with the largest inner products."""
    return top_inner_products(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding", F.col("key") % 100 == 0)
