"""Near-duplicate embeddings from a forest of random-projection trees."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.components import connected_components
from standin.llm.staging import Staging
from standin.llm.textops import mix, whole_groups

#: Vectors compared at a time.
BLOCK = 1024
#: A cell with more vectors is dealt out in pairs of blocks of about this size.
DEAL = 8192
#: Rows per batch between tasks.
STEP = 1 << 14
#: Cells of a vector length have codes of so many bits: first its regions, from LEAVES on its leaves.
LENGTH_BITS, LEAVES = 40, 1 << 20


def dense_regions(sample: np.ndarray, threshold: float, least: int) -> np.ndarray:
    """Centres of the regions that hold at least ``least`` points of the sample each.

    A region reaches as far from its centre as a link does. Two points at its edge,
    in unrelated directions, have the squared threshold as their cosine.
    """
    near, left, centres = threshold**2, np.ones(len(sample), bool), []
    low = sample.astype(np.float32)
    counts = np.concatenate([np.count_nonzero(low[i : i + BLOCK] @ low.T >= near, axis=1) for i in range(0, len(low), BLOCK)])
    for i in np.argsort(-counts, kind="stable"):
        if counts[i] < least:
            break
        if left[i]:
            own = left & (sample @ sample[i] >= near)
            centre = sample[own].mean(0)
            centre /= np.linalg.norm(centre)
            own = left & (sample @ centre >= threshold)
            if own.sum() >= least:
                centres.append(centre)
                left &= ~own
    return np.array(centres).reshape(-1, sample.shape[1])


def regions(x: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first region that holds each row, or their number; and rows and regions of all visits.

    A row visits each earlier region that has room for a link with it: those within
    twice the angle of a link from the centre. So every link of a row in a region is found there.
    """
    at = x @ centres.T
    home = np.where((at >= threshold).any(1), (at >= threshold).argmax(1), len(centres)) if len(centres) else np.zeros(len(x), np.int64)
    rows, visited = np.nonzero((at >= 2 * threshold * abs(threshold) - 1 - 1e-9) & (np.arange(len(centres)) < home[:, None]))
    return home, rows, visited


def fit_forest(sample: np.ndarray, trees: int, depth: int, spill: float, threshold: float, seed: int = 7) -> tuple[np.ndarray, np.ndarray, float]:
    """Directions (trees, depth, dims), a threshold per tree and node, and the width of the overlap.

    Every level of a tree splits along one random direction. A node splits at the
    median of its own sample points, or of the whole sample where it has few. A node
    whose points lie so close together that a split would mostly part links stays whole.
    """
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds = np.zeros((trees, 1 << depth))
    for t in range(trees):
        node = np.ones(len(sample), np.int64)
        for level in range(depth):
            at = sample @ directions[t, level]
            thresholds[t, 1 << level : 2 << level] = np.median(at)
            order = np.lexsort((at, node))
            cut = np.flatnonzero(np.diff(node[order], prepend=-1, append=-1))
            for a, b in zip(cut[:-1], cut[1:]):
                if b - a >= 16:
                    # The squared length of the mean is the mean cosine of all pairs.
                    tight = np.linalg.norm(sample[order[a:b]].mean(0)) >= threshold
                    thresholds[t, node[order[a]]] = -np.inf if tight else at[order[(a + b) // 2]]
            node = 2 * node + (at >= thresholds[t, node])
    return directions, thresholds, spill * float(np.std(sample @ directions[0, 0]))


def leaves(x: np.ndarray, forest: tuple[np.ndarray, np.ndarray, float]) -> tuple[np.ndarray, np.ndarray]:
    """Rows and their leaf codes, in order: one per tree, and more where a row lies close to a split."""
    directions, thresholds, margin = forest
    trees, depth = directions.shape[:2]
    found_rows, found_codes = [], []
    for t in range(trees):
        rows, node = np.arange(len(x)), np.ones(len(x), np.int64)
        at = x @ directions[t].T
        for level in range(depth):
            gap = at[rows, level] - thresholds[t, node]
            left, right = gap < margin, gap >= -margin
            rows, node = np.concatenate((rows[left], rows[right])), np.concatenate((2 * node[left], 2 * node[right] + 1))
        found_rows.append(rows)
        found_codes.append((t << depth) + node - (1 << depth))
    rows, codes = np.concatenate(found_rows), np.concatenate(found_codes)
    order = np.lexsort((codes, rows))
    return rows[order], codes[order]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index joined to each of n points by the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def place(x: np.ndarray, model: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, their cells, and whether a row only visits a region.

    Rows that no region holds go through the forest.
    """
    centres, forest, threshold = model
    home, guests, visited = regions(x, centres, threshold)
    inside, outside = np.flatnonzero(home < len(centres)), np.flatnonzero(home == len(centres))
    rows, codes = leaves(x[outside], forest)
    rows = np.concatenate((inside, guests, outside[rows]))
    codes = np.concatenate((home[inside], visited, LEAVES + codes))
    guest = np.zeros(len(rows), bool)
    guest[len(inside) : len(inside) + len(guests)] = True
    order = np.lexsort((codes, rows))
    return rows[order], codes[order], guest[order]


def fit_model(points: np.ndarray, n: int, trees: int, leaf_size: int, spill: float, threshold: float) -> tuple:
    """Regions and forest for ``n`` vectors, fitted on a sample of them."""
    centres = dense_regions(points, threshold, max(32, math.ceil(leaf_size * len(points) / n)))
    others = points[regions(points, centres, threshold)[0] == len(centres)]
    depth = max(1, math.ceil(math.log2(max(1, n * len(others) / len(points)) / leaf_size)))
    return centres, fit_forest(others if len(others) else points, trees, depth, spill, threshold), threshold


def one_leaf(length: int, threshold: float) -> tuple:
    """The model for a few vectors: all are compared with each other."""
    return np.zeros((0, length)), (np.zeros((1, 1, length)), np.full((1, 2), -np.inf), 0.0), threshold


def _placed(batch: pa.RecordBatch, models: dict[int, tuple[int, tuple]]):
    """Per vector length of a batch: its rows, their unit vectors, and what ``place`` says of them."""
    lengths = pc.list_value_length(batch["v"])
    for length in lengths.unique().to_pylist():
        own = batch.filter(pc.equal(lengths, length))
        x = _units(own["v"])
        number, model = models[length]
        rows, cells, guest = place(x, model)
        yield own, x, rows, (number << LENGTH_BITS) + cells, guest


def _units(column: pa.ListArray) -> np.ndarray:
    """The vectors at length 1."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def deal(ids: np.ndarray, rows: np.ndarray, cells: np.ndarray, crowded: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Send each row to its cells, and in a crowded one to every pair of blocks that has its own block.

    crowded: codes of those cells, sorted, and their numbers of vectors. Returns
    positions in ``rows``, the row's block, and the lower and higher block of the pair.
    """
    codes, sizes = crowded
    blocks = np.ones(len(rows), np.int64)
    if len(codes):
        at = np.minimum(np.searchsorted(codes, cells), len(codes) - 1)
        blocks = np.where(codes[at] == cells, -(-sizes[at] // DEAL), 1)
    block = (mix(ids[rows].view(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)
    entry = np.repeat(np.arange(len(rows)), blocks)
    other = np.arange(len(entry)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return entry, block[entry], np.minimum(block[entry], other), np.maximum(block[entry], other)


def _compare(cell: int, x: np.ndarray, copies: np.ndarray, guest: np.ndarray, cut: int, own: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that no leaf of lower code has found, counted per vector, and a root per vector that all links lead to.

    With a cut, only vectors before it are compared with those behind it. Guests
    aren't compared with each other. Links of a region are found nowhere else.
    """
    n = len(x)
    links, root = np.zeros(n), np.arange(n)
    earlier = [frozenset(c[: np.searchsorted(c, cell)].tolist()) for c in own] if cell % (1 << LENGTH_BITS) >= LEAVES else []
    for i in range(0, cut or n, BLOCK):
        one = slice(i, min(i + BLOCK, cut or n))
        for j in range(cut or i, n, BLOCK):
            two = slice(j, min(j + BLOCK, n))
            if guest[one].all() and guest[two].all():
                continue
            near = x[one] @ x[two].T >= threshold
            if i == j:
                near = np.triu(near, 1)
            if guest[one].any() and guest[two].any():
                near &= ~(guest[one][:, None] & guest[two])
            new = near
            if earlier:
                new = near.copy()
                a, b = np.nonzero(near)
                new[a, b] = np.fromiter((earlier[p].isdisjoint(earlier[q]) for p, q in zip((a + i).tolist(), (b + j).tolist())), bool, len(a))
            new = new.astype(np.float64)
            links[one] += new @ copies[two]
            links[two] += copies[one] @ new
            # One link per row and column between what is still apart, until all links are within a group.
            while (near := near & (root[one][:, None] != root[two])).any():
                a, b = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
                a, b = np.concatenate((a, near[:, b].argmax(0))) + i, np.concatenate((near[a].argmax(1), b)) + j
                root = _roots(n, np.concatenate((np.arange(n), a)), np.concatenate((root, b)))
    return links.astype(np.int64), root


def _search(threshold: float):
    """Per cell, or pair of blocks of one: the number of links per vector, and a spanning forest."""

    def run(batches):
        for table, bounds in whole_groups(batches, ["cell", "low", "high"], STEP):
            cells, low, high, block, guest, ids, copies = (table[c].to_numpy() for c in ("cell", "low", "high", "block", "guest", "id", "copies"))
            for a, b in zip(bounds[:-1], bounds[1:]):
                cut = int(np.searchsorted(block[a:b], high[a])) if low[a] < high[a] else 0
                if b - a < 2 or low[a] < high[a] and cut in (0, b - a):
                    continue
                group = table.slice(a, b - a)
                x = np.frombuffer(b"".join(group["unit"].to_pylist())).reshape(b - a, -1)
                own = group["leaves"].combine_chunks()
                own = np.split(own.flatten().to_numpy(), np.cumsum(own.value_lengths().to_numpy())[:-1])
                links, root = _compare(int(cells[a]), x, copies[a:b].astype(np.float64), guest[a:b], cut, own, threshold)
                keep = (links > 0) | (root != np.arange(b - a))
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][keep]), pa.array(links[keep]), pa.array(ids[a:b][root[keep]])], ["id", "links", "root"])

    return run


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.9, trees: int = 12, leaf_size: int = 256, spill: float = 0.12, sample: int = 16_384) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them.

    Regions with many vectors are found on at most ``sample`` distinct vectors. Each
    vector in one is compared with all that it can link with, so no link of a large
    group is missed. The others are routed through every tree of a forest fitted on
    the same sample, into both sides where they lie close to a split, and compared
    with those in their leaves. Crowded regions and leaves are dealt out over many
    tasks. Cosines are in double precision; equal vectors are compared once. Returns ``vec_id``, ``n_links``, ``component_id`` (smallest
    ``vec_id`` reachable) and ``kept`` (true for that one). Vectors that are null,
    zero, or hold null or non-finite values link with nothing, and others only with
    vectors of as many numbers.
    """
    spark = vectors.sparkSession
    staging = Staging(spark, "embedding-dedup")
    values = F.col("embedding").cast("array<double>")
    bad = F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) | ~F.exists(values, lambda v: v != 0)
    rows = vectors.select("vec_id", F.when(~bad, values).alias("v"))
    rows = rows.withColumn("v", F.transform("v", lambda e: e + F.lit(0.0)))
    rows = staging.write(rows, "rows")
    classes = rows.filter("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = staging.write(classes, "classes")
    lengths = classes.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n")).orderBy("length")
    counts = {r["length"]: r["n"] for r in lengths.collect()}
    edges = spark.createDataFrame([], "id long, links long, root long")
    if counts:
        models = {length: (i, one_leaf(length, threshold)) for i, length in enumerate(counts)}
        many = [length for length, n in counts.items() if n > leaf_size]
        if many:
            share = max(64, sample // len(many))
            drawn = classes.select("id", "v", F.size("v").alias("length")).join(F.broadcast(lengths.filter(F.col("n") > leaf_size)), "length")
            points = drawn.filter(F.pmod(F.xxhash64("id"), F.col("n")) < share).orderBy("id").select("v").toArrow()["v"].combine_chunks()
            drawn_lengths = pc.list_value_length(points)
            for length in many:
                own = _units(points.filter(pc.equal(drawn_lengths, length)))
                models[length] = models[length][0], fit_model(own, counts[length], trees, leaf_size, spill, threshold)

        def count(batches):
            for batch in batches:
                for _, _, _, cells, _ in _placed(batch, held.value):
                    cells, n = np.unique(cells, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

        def route(batches):
            for own, x, rows, cells, guest in (placed for batch in batches for placed in _placed(batch, held.value)):
                every = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(x) + 1)), pa.int32()), pa.array(cells))
                units = pa.array([v.tobytes() for v in x], pa.binary())
                entry, block, low, high = deal(own["id"].to_numpy(), rows, cells, crowded.value)
                for i in range(0, len(entry), STEP):
                    e, part = entry[i : i + STEP], slice(i, i + STEP)
                    at = pa.array(rows[e])
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, (cells[e], low[part], high[part], block[part], guest[e])), *(c.take(at) for c in (own["id"], own["copies"], units, every))],
                        ["cell", "low", "high", "block", "guest", "id", "copies", "unit", "leaves"],
                    )

        held = spark.sparkContext.broadcast(models)
        sizes = classes.select("v").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
        sizes = sizes.filter(F.col("n") > DEAL).orderBy("cell").toPandas()
        crowded = spark.sparkContext.broadcast((sizes["cell"].to_numpy(np.int64), sizes["n"].to_numpy(np.int64)))
        routed = classes.mapInArrow(route, "cell long, low long, high long, block long, guest boolean, id long, copies long, unit binary, leaves array<long>")
        routed = routed.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high", "block", "guest")
        edges = routed.mapInArrow(_search(threshold), "id long, links long, root long")
    edges = staging.write(edges, "edges")
    links = edges.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(edges.select(F.col("id").alias("a"), F.col("root").alias("b")), staging)
    known = classes.join(links, "id", "left").join(groups, "id", "left")
    known = known.select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.join(known, "v", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
