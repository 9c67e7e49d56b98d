"""Connected components of a graph given as edges, by repeated random contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import cut

# So many edges, or fewer, are joined up in one task.
FEW_EDGES = 2_000_000


def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all edges of a task: every node takes the least label around it until none changes."""
    held = list(batches)
    a, b = (np.concatenate([x.column(c).to_numpy() for x in held] or [np.zeros(0, np.int64)]) for c in ("a", "b"))
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[label]
        if np.array_equal(new, label):
            break
        label = new
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(nodes[label], pa.int64())], ["node", "component"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``edges`` (long columns ``a``, ``b``).

    In each round every node moves to that one of itself and its neighbours
    with the least random rank, so a constant share of the nodes disappears
    whatever the shape of the graph; chains and stars both end after few
    rounds. Once the edges are few, a single task finishes. ``component`` is one
    of the component's nodes.
    """
    edges = cut(edges.where("a != b").select("a", "b").distinct())
    moves: list[DataFrame] = []
    while edges.count() > FEW_EDGES:
        rank = F.xxhash64("b", F.lit(len(moves)))
        moved = cut(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                    .unionByName(edges.select("a", F.col("a").alias("b")))
                    .unionByName(edges.select(F.col("b").alias("a"), "b"))
                    .groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "b")).alias("to"))
                    .select(F.col("a").alias("node"), F.col("to.b").alias("to")))
        moves.append(moved)
        edges = cut(edges.join(moved.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
                    .join(moved.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
                    .where("a2 != b2")
                    .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct())
    found = cut(edges.coalesce(1).mapInArrow(join_up, "node long, component long"))
    for moved in reversed(moves):
        ends = found.select(F.col("node").alias("to"), "component")
        found = moved.join(ends, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
