"""Exact search for the highest inner products, with M-trees.

Vectors get one more component that gives all the same length; the highest
inner products are then the least Euclidean distances, and a metric index
applies. Vectors are spread over shards, and each shard is an M-tree: pages of
entries with their distance to the page's routing object and, for inner pages,
a covering radius. A search visits pages best first, skips entries that the
triangle inequality excludes without computing their distance, and ends when
no page can hold a better vector.

Queries are sent to the shards in blocks, and the shards' best results merged.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.shared import cut

SHARD_VECTORS = 16384
BLOCK_QUERIES = 4096
PAGE = 512


def distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - point) ** 2).sum(1))


def build(points: np.ndarray, ids: np.ndarray, router: np.ndarray, rng: np.random.Generator) -> dict:
    """The page that holds ``points``, with its children; ``router`` is its routing object.

    Each entry has a vector, its distance ``to_router``, and a covering ``radius``.
    """
    if len(points) <= PAGE:
        return {"vectors": points, "ids": ids, "radius": np.zeros(len(points)), "to_router": distances(points, router)}
    count = min(PAGE, -(-2 * len(points) // PAGE))
    pivots = points[rng.choice(len(points), count, replace=False)]
    near = ((pivots ** 2).sum(1) - 2 * points @ pivots.T).argmin(1)
    groups = [np.flatnonzero(near == k) for k in range(count)]
    if max(map(len, groups)) > len(points) // 2:  # no pivot separates many equal vectors
        groups = np.array_split(np.argsort(near, kind="stable"), count)
    groups = [g for g in groups if len(g)]
    vectors = np.stack([points[g].mean(0) for g in groups])
    return {"vectors": vectors, "squares": (vectors ** 2).sum(1), "to_router": distances(vectors, router),
            "radius": np.array([distances(points[g], v).max() for g, v in zip(groups, vectors)]),
            "children": [build(points[g], ids[g], v, rng) for g, v in zip(groups, vectors)]}


def search(root: dict, level: float, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` highest inner products with ``query``; ties go to smaller ids.

    ``level`` is the squared length that all vectors of the tree share.
    """
    length = float(query @ query)
    slack = 1e-6 * (1 + (length + level) ** 0.5)  # rounding must not exclude a tie
    ids, scores, reach = np.zeros(0, np.int64), np.zeros(0), np.inf
    queue: list[tuple] = [(0.0, 0, root, None)]
    pushed = 0
    while queue and queue[0][0] <= reach:
        _, _, page, distance = heapq.heappop(queue)
        vectors, radius = page["vectors"], page["radius"]
        at = np.arange(len(vectors))
        if distance is not None and reach < np.inf:
            at = np.flatnonzero(np.abs(distance - page["to_router"]) - radius <= reach)
            vectors = vectors[at]
        products = vectors @ query
        if "children" in page:
            gaps = np.sqrt(np.maximum(length - 2 * products + page["squares"][at], 0))
            for bound, gap, i in zip((gaps - radius[at]).tolist(), gaps.tolist(), at.tolist()):
                if bound <= reach:
                    pushed += 1
                    heapq.heappush(queue, (max(bound, 0.0), pushed, page["children"][i], gap))
            continue
        if len(scores) == k:
            better = products >= scores[-1]
            at, products = at[better], products[better]
        ids, scores = np.concatenate((ids, page["ids"][at])), np.concatenate((scores, products))
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
        if len(best) == k:
            reach = max(length + level - 2 * float(scores[-1]), 0) ** 0.5 + slack
    return ids, scores


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def index_shard(key: tuple, table: pa.Table) -> pa.Table:
    """The M-tree of one shard, as bytes."""
    vectors, level = matrix(table.column("vector")), table.column("level")[0].as_py()
    rest = np.sqrt(np.maximum(level - (vectors ** 2).sum(1), 0))
    points = np.column_stack((vectors, rest))
    tree = build(points, table.column("vec_id").to_numpy(), points.mean(0), np.random.default_rng(1))
    return pa.table({"size": [key[0].as_py()], "shard": [key[1].as_py()], "level": [level],
                     "tree": pa.array([pickle.dumps(tree)], pa.binary())})


def searcher(k: int):
    """Function that runs a block of queries against one shard."""

    def run(trees: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if trees.num_rows and queries.num_rows:
            tree, level = pickle.loads(trees.column("tree")[0].as_py()), trees.column("level")[0].as_py()
            vectors = matrix(queries.column("vector"))
            vectors = np.column_stack((vectors, np.zeros(len(vectors))))
            own = queries.column("vec_id").to_numpy()
            for number, (query_id, query) in enumerate(zip(own.tolist(), vectors)):
                more = 1
                while True:  # other vectors under the query's own id don't count
                    ids, scores = search(tree, level, query, k + more)
                    kept = np.flatnonzero(ids != query_id)[:k]
                    if len(kept) == k or len(ids) < k + more:
                        break
                    more *= 8
                found.append((queries.column("query")[number].as_py(), query_id, ids[kept], scores[kept]))
        size = [len(f[2]) for f in found]
        return pa.table({
            "query": pa.array(np.repeat([f[0] for f in found], size), pa.int64()),
            "query_id": pa.array(np.repeat([f[1] for f in found], size), pa.int64()),
            "vec_id": pa.array(np.concatenate([f[2] for f in found] or [[]]), pa.int64()),
            "score": pa.array(np.concatenate([f[3] for f in found] or [[]]).astype(np.int64))})

    return run


def highest_products(vectors: DataFrame, is_query: Column, k: int, scale: float = 64) -> DataFrame:
    """For each query, the ``k`` other vectors with the highest integer inner product.

    ``vectors`` has ``vec_id, embedding``; the condition ``is_query`` picks the
    queries. Each component x becomes floor(``scale`` * x). Scores are exact
    while they stay below 2**53. Rows with a null id, a null vector or a null or
    non-finite component take no part. Exact copies of a row count once;
    vectors are only compared with vectors of their own length, and never with
    others under the query's own id. An empty table gives an empty result.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = cut(vectors.where("vec_id is not null and size(embedding) > 0").where(finite).select(
        F.col("vec_id").cast("long"), is_query.alias("is_query"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")).distinct()
        .withColumn("size", F.size("vector").cast("long")))
    sizes = rows.groupBy("size").agg(
        F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("level"),
        F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).alias("shards"),
        F.ceil(F.count_if("is_query") / BLOCK_QUERIES).alias("blocks"))
    rows = rows.join(sizes, "size")
    spread = F.xxhash64("vec_id", "vector")
    trees = (rows.withColumn("shard", F.pmod(spread, "shards")).select("size", "shard", "vec_id", "vector", "level")
             .groupBy("size", "shard").applyInArrow(index_shard, "size long, shard long, level double, tree binary"))
    trees = trees.join(sizes.select("size", "blocks"), "size").where("blocks > 0").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    queries = rows.where("is_query").select(
        "size", "vec_id", "vector", spread.alias("query"), F.pmod(spread, "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"))
    keys = ["size", "shard", "block"]
    found = trees.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        searcher(k), "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
