"""Exact top-k search by inner product with an M-tree spread over tasks.

Inner products become distances: each vector gets one more component that
brings all of them to the same length, and a query gets a zero there.  The
nearest vectors are then those with the largest inner products, and the
triangle inequality holds.

* The top of the tree is a bounded table: ``ROUTES`` routing vectors, each with
  the covering radius of the vectors nearest to it.  A query visits only the
  regions whose ball reaches into its search radius, which starts at its k-th
  best score among a bounded sample.
* A region is cut into subtrees of bounded size, each searched in a task.  A
  subtree consists of pages with a routing vector, a covering radius and the
  distance of each entry to the routing vector.  Pages are visited best first;
  the stored distances rule out entries before any product is computed.

Results are exact: bounds only skip what can't enter the result, ties
included.  Defined results: vectors that are null, empty or hold null or
non-finite components take no part; shorter vectors count as padded with
zeros; rows with the query's id are no candidates; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, map_runs
from panelcast.session import cut_lineage

#: Routing vectors of the top level, and vectors sampled for the first search radius.
ROUTES, SAMPLE = 48, 1_024
#: Vectors of a subtree, and queries that visit it in one task.
SUBTREE, QUERY_BLOCK = 16_384, 32_768


def scaled(embedding: Column) -> Column:
    """Each component as the integer floor(256 x); null if a component is missing or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.size(embedding) > 0) & F.forall(embedding, lambda x: finite(x.cast("double")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(F.lit(256.0) * x.cast("double")).cast("double")))


def matrix(column) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Sphere:
    """Distances between vectors brought to one length by a further component."""

    def __init__(self, square: float):
        self.square = square
        self.slack = 1e-6 * (1 + square**0.5)

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lifted = [np.sqrt(np.maximum(self.square - (x * x).sum(axis=1), 0)) for x in (a, b)]
        return np.sqrt(np.maximum(2 * (self.square - a @ b.T - np.outer(*lifted)), 0))

    def from_scores(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distances from queries, which have no further component, by their inner products."""
        return np.sqrt(np.maximum((queries * queries).sum(axis=-1) + self.square - 2 * scores, 0))


class Subtree:
    """Pages of vectors around routing vectors of their own."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, sphere: Sphere):
        self.sphere = sphere
        routes = vectors[:: max(1, int(len(ids) ** 0.5))]
        distances = sphere.between(vectors, routes)
        nearest = distances.argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.to_route = distances[order, nearest[order]]
        used, starts = np.unique(nearest[order], return_index=True)
        self.routes, self.bounds = routes[used], [*starts.tolist(), len(ids)]
        self.radii = np.maximum.reduceat(self.to_route, starts)

    def search(self, query_id: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best entries with a score of at least ``floor``."""
        sphere = self.sphere
        to_routes = sphere.from_scores(query, self.routes @ query)
        nearest_possible = to_routes - self.radii
        ids, scores = np.array([], np.int64), np.array([])
        reach = sphere.from_scores(query, np.float64(floor)) + sphere.slack
        for page in np.argsort(nearest_possible):
            if nearest_possible[page] > reach:
                break
            part = slice(self.bounds[page], self.bounds[page + 1])
            near = np.abs(self.to_route[part] - to_routes[page]) <= reach
            near &= self.ids[part] != query_id
            found = self.vectors[part][near] @ query
            good = found >= floor
            ids, scores = np.append(ids, self.ids[part][near][good]), np.append(scores, found[good])
            if len(ids) > k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            if len(ids) == k and scores.min() > floor:
                floor = scores.min()
                reach = sphere.from_scores(query, floor) + sphere.slack
        return ids, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's k best vectors.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as
    doubles, null where a row takes no part.
    """
    empty = "query_id bigint, rank int, vec_id bigint, score bigint"
    usable = vectors.where("vector IS NOT NULL").select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    facts = usable.agg(F.max(F.size("vector")).alias("width"), F.max(square).alias("square")).first()
    if facts.width is None:
        return vectors.sparkSession.createDataFrame([], empty)
    asked = queries.where("vector IS NOT NULL").select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector")
    pad = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), facts.width)), 1, facts.width)
    usable, asked = usable.withColumn("vector", pad), asked.withColumn("vector", pad)
    sphere = Sphere(facts.square)
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample_ids, sample = np.array([r.vec_id for r in drawn]), np.array([r.vector for r in drawn])
    routes = np.unique(sample[:ROUTES], axis=0)

    def place(batches):
        for batch in batches:
            distances = sphere.between(matrix(batch.column("vector")), routes)
            region = distances.argmin(axis=1)
            columns = [*batch.columns, pa.array(region.astype(np.int32)), pa.array(distances[np.arange(len(region)), region])]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "region", "distance"])

    placed = cut_lineage(map_batches(usable, place, "vec_id bigint, vector array<double>, region int, distance double"))
    # One row per routing vector.
    regions = placed.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), F.max("distance").alias("radius")).collect()
    radii, subtrees = np.full(len(routes), -np.inf), np.zeros(len(routes), np.int64)
    for r in regions:
        radii[r.region], subtrees[r.region] = r.radius, -(-r.rows // SUBTREE)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def visit(batches):
        for batch in batches:
            ids, wanted = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"))
            scores = wanted @ sample.T
            scores[ids[:, None] == sample_ids[None, :]] = -np.inf
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(sample) >= k else np.full(len(ids), -np.inf)
            reach = sphere.from_scores(wanted, floor) + sphere.slack
            to_routes = np.stack([sphere.from_scores(wanted, wanted @ r) for r in routes], axis=1)
            query, region = np.nonzero(to_routes - radii <= reach[:, None])
            repeats = subtrees[region]
            subtree = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
            query, region = np.repeat(query, repeats), np.repeat(region, repeats)
            taken = batch.take(pa.array(query))
            columns = [*taken.columns, pa.array(region.astype(np.int32)), pa.array(subtree.astype(np.int32)), pa.array(floor[query])]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "region", "subtree", "floor"])

    visits = map_batches(asked, visit, "vec_id bigint, vector array<double>, region int, subtree int, floor double")
    cuts = F.element_at(F.array(*[F.lit(int(max(n, 1))) for n in subtrees]), F.col("region") + 1)
    entries = placed.select(
        "vec_id", "vector", "region", F.pmod(F.xxhash64("vec_id"), cuts).cast("int").alias("subtree"), F.lit(None).cast("double").alias("floor")
    )
    dealt = entries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(False)).unionByName(
        visits.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(True))
    )

    def search(table, starts):
        ids, rows = table.column("vec_id").to_numpy(), matrix(table.column("vector"))
        asks, floors = table.column("asks").to_numpy(), table.column("floor").to_numpy()
        found = [(np.array([], np.int64), np.array([], np.int64), np.array([]))]
        for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
            first = start + int(np.count_nonzero(~asks[start:end]))
            if first == start or first == end:
                continue
            tree = Subtree(ids[start:first], rows[start:first], sphere)
            for i in range(first, end):
                best, scores = tree.search(ids[i], rows[i], k, floors[i])
                found.append((np.full(len(best), ids[i]), best, scores))
        query, best, scores = map(np.concatenate, zip(*found, strict=True))
        return pa.table({"query_id": query, "vec_id": best, "score": scores.astype(np.int64)})

    near = map_runs(dealt, ["region", "subtree", "block"], ["asks", "vec_id"], search, "query_id bigint, vec_id bigint, score bigint")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", ranked.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
