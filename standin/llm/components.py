"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.staging import Staging

#: Edges that a task joins at a time.
CHUNK = 1 << 20


def _smallest_reachable(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For nodes 0 to ``nodes`` - 1, the smallest one that the edges lead to."""
    root = np.arange(nodes)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, np.concatenate((root[a], root[b])), np.tile(low, 2))
        while (root[root] != root).any():
            root = root[root]
    return root


def _join_in_task(batches):
    """Replace the edges of a task by one from each node to the smallest that it reaches by them."""
    held: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if held and (batch is None or sum(b.num_rows for b in held) >= CHUNK):
            table = pa.Table.from_batches(held)
            nodes, at = np.unique(np.concatenate((table["a"].to_numpy(), table["b"].to_numpy())), return_inverse=True)
            root = _smallest_reachable(at[: len(table)], at[len(table) :], len(nodes))
            on = root != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[on]), pa.array(nodes[root[on]])], ["u", "v"])
            held = []


def _unfinished(down: DataFrame) -> bool:
    """Whether a node still hangs on two others, or on one that itself hangs on another."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("head")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("head")))
    roles = down.select(F.inline(ends)).groupBy("node").agg((F.sum("up") + F.max("head")).alias("roles"))
    return not roles.filter("roles > 1").isEmpty()


def connected_components(edges: DataFrame, staging: Staging, name: str = "components") -> DataFrame:
    """Give every node of ``edges`` (columns ``a`` and ``b``, long) the smallest node it can reach.

    Returns ``id`` and ``component``. Each task first joins what it can with the edges it
    holds; what is left is dealt out again, ``CHUNK`` edges to a task. If that takes several
    tasks, the rest is rewired in rounds of large-star and small-star steps until each node
    hangs on its component's smallest node, so no task holds more than its share; the
    number of rounds grows with the logarithm of the longest path. Self loops, repeated edges
    and edges with a null end are harmless. An empty edge table gives an empty result.
    """
    down = edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).filter("a != b")
    down = staging.write(down.mapInArrow(_join_in_task, "u long, v long"), f"{name}_0")
    tasks = max(1, -(-down.count() // CHUNK))
    dealt = down.select(F.col("u").alias("a"), F.col("v").alias("b")).repartition(tasks)
    down, step = staging.write(dealt.mapInArrow(_join_in_task, "u long, v long"), f"{name}_1"), 1
    staging.drop(f"{name}_0")
    while tasks > 1 and _unfinished(down):
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u > v")
        step += 1
        previous, down = f"{name}_{step - 1}", staging.write(small.union(low).distinct(), f"{name}_{step}")
        staging.drop(previous)
    heads = down.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return down.select(F.col("u").alias("id"), F.col("v").alias("component")).union(heads)
