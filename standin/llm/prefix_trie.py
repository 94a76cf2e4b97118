"""The trie of conversation openings: which beginnings conversations share, and what sharing them saves.

Conversations are sorted by their turns. Neighbours are joined by the number of turns
that they have in common, the deepest joins first: each set of joined conversations at
a depth is a node, and where sets meet, the trie branches. A task does this for its own
stretch of the order. Only the openings at the two edges of a stretch can go on in
another one. Tasks leave these unfinished, contracted to what hangs on them, and one last
step joins them across the edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.staging import Staging

#: Turns in a stretch, about.
TURNS = 1_000_000
#: Conversations that end at an unfinished node are passed on in blocks of so many.
BLOCK = 50_000
NOTHING = hashlib.sha256(b"").hexdigest()
#: No conversation: larger than any id.
NONE = np.iinfo(np.int64).max
DIGEST = np.dtype([("a", "<u8"), ("b", "<u8")])
#: Kinds of rows: finished nodes, openings at edges, ids that end on these, and the conversation that names an edge's node.
NODE, EDGE, ENDS, NAME = range(4)
FACTS = ["n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens"]
SCHEMA = pa.schema([(c, pa.int64()) for c in ["kind", "edge", "depth", *FACTS, "parent_conv_id", "length"]] + [("ends", pa.string()), ("turn", pa.binary())])
PARTS = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else f.type}" for f in SCHEMA)


def _rows(n: int, **columns) -> pa.RecordBatch:
    """Rows of ``SCHEMA``: single values are repeated, columns not given are null."""
    arrays = []
    for field in SCHEMA:
        value = columns.get(field.name)
        if value is None:
            arrays.append(pa.nulls(n, field.type))
        elif np.isscalar(value):
            arrays.append(pa.array([value] * n, field.type))
        else:
            arrays.append(pa.array(value, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=SCHEMA)


@dataclass
class Level:
    """All nodes of one depth."""

    depth: int
    #: The first sequence through each node, and one column of ``FACTS`` for each.
    first: np.ndarray
    facts: np.ndarray
    unfinished: np.ndarray
    #: Rows of input that belong to this depth, and their nodes.
    rows: np.ndarray
    node: np.ndarray
    #: Of each node its parent's place in the next level.
    parent: np.ndarray | None = None


def _levels(turns: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, sequence: np.ndarray, depths: np.ndarray, facts: np.ndarray, edges: bool) -> Iterator[tuple[Level, Level | None]]:
    """Join sorted sequences by the turns that neighbours share, and yield each depth's nodes with the next level, from the deepest up to the root.

    ``turns`` and ``lengths`` hold all sequences end to end, ``sizes`` their numbers of turns. Row i of the
    input hangs ``facts[:, i]`` on the node at ``depths[i]`` of ``sequence[i]``. With ``edges``, the nodes that
    the first or the last sequence runs through stay unfinished and pass nothing up.
    """
    begin = np.cumsum(sizes) - sizes
    # Turns that each sequence shares with the one before.
    both = np.minimum(sizes[1:], sizes[:-1])
    place = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    differ = turns[np.repeat(begin[:-1], both) + place] != turns[np.repeat(begin[1:], both) + place]
    common = both.copy()
    np.minimum.at(common, np.repeat(np.arange(len(both)), both)[differ], place[differ])
    common = np.append(-1, common)
    by_common, by_depth = np.argsort(common, kind="stable"), np.argsort(depths, kind="stable")
    joins = np.searchsorted(common[by_common], np.arange(sizes.max() + 2))
    hung = np.searchsorted(depths[by_depth], np.arange(sizes.max() + 2))

    head = np.arange(len(sizes))

    def root(who: np.ndarray) -> np.ndarray:
        found = head[who]
        while (head[found] != found).any():
            found = head[found]
        head[who] = found
        return found

    below: Level | None = None
    for depth in range(int(sizes.max()), -1, -1):
        joined = by_common[joins[depth] : joins[depth + 1]]
        head[joined] = joined - 1
        while (head[joined] != head[head[joined]]).any():
            head[joined] = head[head[joined]]
        rows = by_depth[hung[depth] : hung[depth + 1]]
        passed, starts = np.zeros((5, 0), np.int64), rows[:0]
        if below is not None:
            passed, starts = below.facts.copy(), below.first
            passed[2] = 1
            passed[:, below.unfinished] = np.array([[0], [NONE], [0], [0], [0]])
        first, at = np.unique(root(np.concatenate((starts, sequence[rows]))), return_inverse=True)
        all_facts = np.concatenate((passed, facts[:, rows]), axis=1)
        own = np.zeros((5, len(first)), np.int64)
        own[1] = NONE
        for k in (0, 2, 3, 4):
            np.add.at(own[k], at, all_facts[k])
        np.minimum.at(own[1], at, all_facts[1])
        unfinished = np.zeros(len(first), bool)
        if edges:
            unfinished[0] = first[0] == 0
            unfinished[-1] |= sizes[-1] >= depth
        done = ~unfinished
        own[3, done & (own[2] == 0)] = 1
        if depth:
            own[4, done] += (own[0, done] - 1) * lengths[begin[first[done]] + depth - 1]
        level = Level(depth, first, own, unfinished, rows, at[len(starts) :])
        if below is not None:
            below.parent = at[: len(starts)]
            yield below, level
        below = level
    yield below, None


def _nodes(level: Level, up: Level | None, ends: np.ndarray | None, edge: int) -> pa.RecordBatch:
    """The finished nodes of a level. One whose parent is unfinished names the parent's edge instead."""
    done = np.flatnonzero(~level.unfinished)
    columns = dict(zip(FACTS, level.facts[:, done])) | {"kind": NODE, "depth": level.depth, "ends": None if ends is None else ends[done]}
    if up is not None:
        parent = level.parent[done]
        waits = up.unfinished[parent]
        columns["parent_conv_id"] = pa.array(up.facts[1][parent], mask=waits)
        columns["edge"] = pa.array(edge + (up.first[parent] != 0), mask=~waits)
    return _rows(len(done), **columns)


def _stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie of one stretch of sorted conversations."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    edge = 2 * TaskContext.get().partitionId()
    ids, texts = table["conv_id"].to_numpy(), table["turns"].to_pylist()
    turns, sizes = np.frombuffer(b"".join(texts), DIGEST), np.array([len(t) // 16 for t in texts])
    lengths = table["lengths"].combine_chunks().flatten().to_numpy()
    n = len(ids)
    facts = np.zeros((5, n), np.int64)
    facts[0], facts[1] = 1, ids
    open_facts = [np.zeros((5, sizes[who] + 1), np.int64) for who in (0, n - 1)]
    for side in open_facts:
        side[1] = NONE
    for level, up in _levels(turns, lengths, sizes, np.arange(n), sizes, facts, edges=True):
        ends = np.full(len(level.first), None, object)
        # Conversations that end here come in order of their nodes and, within a node, of their ids.
        cuts = np.flatnonzero(np.diff(level.node, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(level.node))):
            node, own = level.node[a], ids[level.rows[a:b]].tolist()
            if level.unfinished[node]:
                blocks = [",".join(map(str, own[i : i + BLOCK])) for i in range(0, len(own), BLOCK)]
                yield _rows(len(blocks), kind=ENDS, edge=edge + int(level.first[node] != 0), depth=level.depth, length=range(len(blocks)), ends=blocks)
            else:
                ends[node] = hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()
        yield _nodes(level, up, ends, edge)
        for node in np.flatnonzero(level.unfinished):
            open_facts[int(level.first[node] != 0)][:, level.depth] = level.facts[:, node]
    for side, who in enumerate((0, n - 1)):
        data = texts[who]
        own = [b"", *(data[i : i + 16] for i in range(0, len(data), 16))]
        size = np.append(0, lengths[sizes[:who].sum() :][: sizes[who]])
        yield _rows(len(own), kind=EDGE, edge=edge + side, depth=range(len(own)), turn=own, length=size, **dict(zip(FACTS, open_facts[side])))


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the openings at all edges, sorted by edge and depth: finished nodes, and for each edge and depth its node's name."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    depth, edge = table["depth"].to_numpy(), table["edge"].to_numpy()
    begin = np.flatnonzero(depth == 0)
    sizes, turn = np.diff(np.append(begin, len(depth))) - 1, depth > 0
    turns = np.frombuffer(b"".join(table["turn"].to_pylist()), DIGEST)
    facts = np.stack([table[c].to_numpy() for c in FACTS])
    for level, up in _levels(turns, table["length"].to_numpy()[turn], sizes, np.repeat(np.arange(len(begin)), sizes + 1), depth, facts, edges=False):
        yield _nodes(level, up, None, 0)
        yield _rows(len(level.rows), kind=NAME, edge=edge[level.rows], depth=level.depth, conv_id=level.facts[1][level.node])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each node, whose blocks follow one another; no more than a batch of blocks is held."""
    node, digest = None, None
    for batch in batches:
        for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ends"))):
            if (conv, depth) == node:
                digest.update(b",")
            else:
                if node:
                    yield pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "sha": [digest.hexdigest()]})
                node, digest = (conv, depth), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "sha": [digest.hexdigest()]})


def opening_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the root, which has no turn, to whole conversations.

    ``turns`` has ``conv_id``, ``turn`` (null comes first), ``role`` and ``text``; null roles and texts are empty.
    Turns of one number are ordered by role, then by a hash of their text. ``conversations`` may name more ids
    (``conv_id``), which count even without turns. Rows without an id are left out, and no rows give no trie.

    A node is named by its smallest conversation, ``conv_id``, and its ``depth``. ``n_convs`` conversations begin so,
    it has ``n_children``, and ``n_leaves`` childless nodes lie below it, itself included. ``saved_tokens`` adds up, over the
    node and all below it, the characters of each last text times the conversations that need no copy of it.
    ``ends_sha256`` hashes the ids, rising and joined by commas, of the conversations that end at the node.

    A conversation's turns are held together as 24 bytes each. Turns are told apart by 128 bits of a hash.
    """
    spark = turns.sparkSession
    staging = Staging(spark, "opening-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 32)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn"), role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("length"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("own"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    own = F.sort_array(F.collect_list("own"))
    whole = rows.filter("conv_id is not null").groupBy("conv_id").agg(own.alias("own"))
    whole = whole.select("conv_id", F.unhex(F.array_join(F.col("own.digest"), "")).alias("turns"), F.col("own.length").alias("lengths"))
    whole = staging.write(whole, "conversations")
    size = whole.agg(F.sum(F.size("lengths"))).first()[0] or 0
    many = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TURNS + 1)
    dealt = whole.repartitionByRange(many, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    parts = staging.write(dealt.mapInArrow(_stretch, PARTS), "parts")
    # Two openings for each stretch.
    edges = parts.filter(F.col("kind") == EDGE).repartition(1).sortWithinPartitions("edge", "depth")
    joined = staging.write(edges.mapInArrow(_across, PARTS), "joined")

    names = joined.filter(F.col("kind") == NAME).select("edge", "depth", F.col("conv_id").alias("name"))
    ends = parts.filter(F.col("kind") == ENDS).join(names, ["edge", "depth"]).select(F.col("name").alias("conv_id"), "depth", "edge", "length", "ends")
    ends = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "edge", "length").select("conv_id", "depth", "ends")
    ends = ends.mapInArrow(_hashed, "conv_id long, depth long, sha string")
    inner = parts.filter(F.col("kind") == NODE)
    below_edge = inner.filter("edge is not null").join(names.withColumn("depth", F.col("depth") + 1), ["edge", "depth"]).withColumn("parent_conv_id", F.col("name"))
    at_edge = joined.filter(F.col("kind") == NODE).drop("ends").join(ends.withColumnRenamed("sha", "ends"), ["conv_id", "depth"], "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256")]
    return inner.filter("edge is null").select(columns).union(below_edge.select(columns)).union(at_edge.select(columns))
