"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each document's shingles are hashed into groups, and the counts per group make it
a point. The sum of the smaller coordinates of two points bounds the shingles that
they share, so an R-tree over points finds all documents that can be similar
enough. Points only meet where their documents share a rare shingle: of any two
similar sets, the first fifths in one fixed order have a shingle in common. Pairs
that the bound lets through are verified on the full sets, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from standin.llm.components import connected_components
from standin.llm.membership import split_by_membership
from standin.llm.staging import Staging
from standin.llm.textops import PLACE, fixed_bytes, mix, shingle_sets, whole_groups

GROUPS = 256
LEAF = 32
FULL = 65535
STEP = 1 << 14
#: Most common shingles that are put last in the order. The list's length bears on speed alone.
COMMON = 1 << 18
BLOCK = 2048
#: Candidate pairs for each member up to which a group gives all of them at once.
FEW = 2


def _seen_again(batches):
    """Shingles that a task has met before, with the number of times; a fixed table remembers the last ones."""
    last = np.zeros(1 << 20, np.uint64)
    for batch in batches:
        again = []
        for _, s in shingle_sets(batch["text"]):
            slot = (s >> np.uint64(44)).astype(np.int64)
            again.append(s[last[slot] == s])
            last[slot] = s
        tokens, n = np.unique(np.concatenate(again) if again else last[:0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], ["token", "n"])


def _point(s: np.ndarray) -> bytes:
    """Shingles per group; the groups follow from the hashes' low bits."""
    return np.minimum(np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS), FULL).astype("<u2").tobytes()


def _describe(common: tuple[np.ndarray, np.ndarray]):
    """Per text: set size, two hashes of the set, its point, and its first shingles, rare ones first."""
    tokens, counts = common

    def run(batches):
        for batch in batches:
            rows = []
            for _, s in shingle_sets(batch["text"]):
                n = len(s)
                need = n - (4 * n + 4) // 5 + 1 if n else 0
                at = np.minimum(np.searchsorted(tokens, s), max(len(tokens) - 1, 0))
                known = tokens[at] == s if len(tokens) else np.zeros(n, bool)
                rare = s[~known][:need]
                late = s[known]
                if len(rare) < need:
                    late = late[np.lexsort((late, counts[at[known]]))][: need - len(rare)]
                else:
                    late = late[:0]
                keys = mix(s ^ PLACE[1]).sum(), mix(s ^ PLACE[2]).sum()
                rows.append((n, *(int(k) - (1 << 63) for k in keys), _point(s), rare.view(np.int64), late.view(np.int64)))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n", "k1", "k2", "point", "rare", "late"])

    return run


def _possible(points: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether pairs can be similar enough, and the bound on what they share."""
    bound = np.zeros(len(a), np.int64)
    for i in range(0, len(a), STEP):
        low = np.minimum(points[a[i : i + STEP]], points[b[i : i + STEP]])
        bound[i : i + STEP] = np.where((low == FULL).any(1), 1 << 40, low.sum(1, dtype=np.int64))
    return 9 * bound >= 4 * (sizes[a] + sizes[b]), bound


def _leaves(points: np.ndarray, sizes: np.ndarray, parts: np.ndarray, members: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves of an R-tree over the members, each with the queries that it can't rule out.

    Nodes are split at the median of their widest coordinate. A query leaves a node
    whose largest coordinates bound the overlap too low, or whose members are all
    joined with the query already.
    """
    own = points[members]
    top = own.max(0)
    on = np.zeros(len(queries), bool)
    for i in range(0, len(queries), STEP):
        low = np.minimum(points[queries[i : i + STEP]], top)
        bound = np.where((low == FULL).any(1), 1 << 40, low.sum(1, dtype=np.int64))
        on[i : i + STEP] = 9 * bound >= 4 * (sizes[queries[i : i + STEP]] + sizes[members].min())
    part = parts[members]
    if (part == part[0]).all():
        on &= parts[queries] != part[0]
    queries = queries[on]
    if not len(queries):
        return
    if len(members) <= LEAF:
        yield members, queries
        return
    widest = int((top - own.min(0)).argmax())
    order = members[np.argsort(own[:, widest], kind="stable")]
    del own
    for half in (order[: len(order) // 2], order[len(order) // 2 :]):
        yield from _leaves(points, sizes, parts, half, queries)


def _best(who: np.ndarray, other: np.ndarray, share: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each document's partners the one with the highest share; the smallest id of equals."""
    order = np.lexsort((ids[other], -share, who))
    order = order[np.append(True, who[order][1:] != who[order][:-1])[: len(order)]]
    return who[order], other[order], share[order]


def _search(every: bool):
    """Candidate pairs of documents not joined yet, within each group that shares a shingle.

    A group with few pairs gives all of them. Another gives only the best partner of each
    member, and its token with nulls for the pair to say that it held others back.
    every: hold no pair back.
    """

    def run(batches):
        for table, bounds in whole_groups(batches, ["token", "low", "high"], 1 << 14):
            ids, sizes, parts = (table[c].to_numpy() for c in ("id", "n", "part"))
            block, low, high, token = (table[c].to_numpy() for c in ("block", "low", "high", "token"))
            points = fixed_bytes(table["point"], "<u2").reshape(-1, GROUPS)
            size = np.diff(bounds)
            group = np.repeat(np.arange(len(size)), size)

            def possible(a, b):
                # A large group is dealt out in pairs of blocks; each pair compares across its blocks alone.
                on = (parts[a] != parts[b]) & ((low[a] == high[a]) | (block[a] != block[b]))
                a, b = a[on], b[on]
                on, bound = _possible(points, sizes, a, b)
                a, b, bound = a[on], b[on], bound[on]
                return a, b, bound / (sizes[a] + sizes[b])

            def best(a, b, share):
                return _best(np.concatenate((a, b)), np.concatenate((b, a)), np.tile(share, 2), ids)

            found, held = [(group[:0], group[:0], np.zeros(0))], np.zeros(len(size), bool)
            for k in range(1, min(LEAF, int(size.max(initial=0)))):
                a = np.flatnonzero((group[k:] == group[:-k]) & (size[group[k:]] <= LEAF))
                found.append(possible(a, a + k))
            if not every:
                a, b, share = (np.concatenate(x) for x in zip(*found))
                held = np.bincount(group[a], minlength=len(size)) > FEW * size
                on = held[group[a]]
                found = [(a[~on], b[~on], share[~on]), best(a[on], b[on], share[on])]
            for g in np.flatnonzero(size > LEAF):
                members, own, n = np.arange(bounds[g], bounds[g + 1]), [], 0
                for leaf, queries in _leaves(points, sizes, parts, members, members):
                    a, b = np.repeat(queries, len(leaf)), np.tile(leaf, len(queries))
                    own.append(possible(a[a < b], b[a < b]))
                    n += len(own[-1][0])
                    if not every and n > max(FEW * size[g], 1 << 20):
                        held[g], own, n = True, [best(*(np.concatenate(x) for x in zip(*own)))], 0
                if not every and own and (held[g] or n > FEW * size[g]):
                    held[g], own = True, [best(*(np.concatenate(x) for x in zip(*own)))]
                found += own
            a, b, _ = (np.concatenate(x) for x in zip(*found))
            pairs = np.unique(np.stack((np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]))), axis=1)
            more = np.unique(token[bounds[:-1][held]])
            columns = [pa.array(pairs[0]), pa.array(pairs[1]), pa.nulls(pairs.shape[1], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "token"])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(more), pa.int64()), pa.nulls(len(more), pa.int64()), pa.array(more)], ["a", "b", "token"])

    return run


def _sets(batches):
    for batch in batches:
        sets = [s.tobytes() for _, s in shingle_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["id", "shingles"])


def _verify(batches):
    for batch in batches:
        on = []
        for x, y in zip(batch["x"], batch["y"]):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = np.sort(np.concatenate((x, y)))
            shared = int((both[1:] == both[:-1]).sum())
            on.append(100 * shared >= 80 * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(on, pa.bool_()))


def _with_parts(points: DataFrame, components: DataFrame) -> DataFrame:
    """Points with the group that each document belongs to so far."""
    return points.join(components, "id", "left").select("id", "n", "point", F.coalesce("component", "id").alias("part"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Words are split at ASCII white space and A-Z lower-cased. Returns per row ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by such
    links. A text with one to four words is one shingle; a null or empty text has
    none and is linked with nothing. ``doc_id`` must be a whole number; a row without
    one gets no component, and rows that share one count as one document.

    Equal sets are joined first and searched once. Documents that share a rare shingle are
    then searched together: all candidate pairs are verified where they are few, else each
    document's nearest neighbour, which joins large groups of copies by few links. Only
    groups that held pairs back are searched again, among what isn't joined yet.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "ngram-join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = texts.select("text").mapInArrow(_seen_again, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    common = common.filter("n >= 8").orderBy(F.desc("n"), "token").limit(COMMON).toPandas()
    tokens, counts = common["token"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy()
    order = np.argsort(tokens)
    held = spark.sparkContext.broadcast((tokens[order], counts[order]))

    def describe(batches):
        return _describe(held.value)(batches)

    schema = "doc_id long, n long, k1 long, k2 long, point binary, rare array<long>, late array<long>"
    described = staging.write(texts.mapInArrow(describe, schema), "described")
    rows = staging.write(described.select("doc_id", "n", "k1", "k2"), "rows")
    classes = rows.filter("n > 0 and doc_id is not null").groupBy("k1", "k2", "n").agg(F.min("doc_id").alias("id"))
    classes = staging.write(classes, "classes")
    # One document stands for each class. Only those that may be copies of it are moved to be left out.
    known = "n > 0 and doc_id is not null"
    copies = rows.filter(known).join(classes, ["k1", "k2", "n"]).filter("doc_id != id")
    copies = staging.write(copies.select(F.col("doc_id").alias("_id"), F.col("k1").alias("_k1")).distinct(), "copies")
    concerned, rest = split_by_membership(described.filter(known), "doc_id", copies, "_id")
    one = concerned.join(copies, (F.col("doc_id") == F.col("_id")) & (F.col("k1") == F.col("_k1")), "left_anti").union(rest)
    one = one.withColumnRenamed("doc_id", "id")

    # Near copies meet at many shingles with the same members; each set of members is searched once.
    members, who = F.count("*"), F.bit_xor(F.xxhash64("id"))
    own = Window.partitionBy("token")
    rare = one.select("id", F.explode("rare").alias("token"))
    rare = rare.withColumns({"members": members.over(own), "who": who.over(own)}).filter("members > 1")
    late = one.filter(F.size("late") > 0).select("id", F.explode("late").alias("token"))
    sizes = late.groupBy("token").agg(members.alias("members"), who.alias("who")).filter("members > 1")
    meets = rare.select("id", "who", "members").union(late.join(sizes, "token").select("id", "who", "members"))
    meets = meets.select("id", F.xxhash64("who", "members").alias("token"), "members").distinct()
    meets = staging.write(meets, "meets")
    points = staging.write(one.join(meets.select("id").distinct(), "id", "left_semi").select("id", "n", "point").dropDuplicates(["id"]), "points")

    # From here on the long lists of shingles aren't needed.
    staging.drop("described")

    def candidates(meets: DataFrame, parts: DataFrame, every: bool, name: str) -> DataFrame:
        blocks = F.ceil(F.col("members") / BLOCK).cast("long")
        dealt = meets.join(parts, "id").withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "members")
        dealt = dealt.repartition("token", "low", "high").sortWithinPartitions("token", "low", "high", "id")
        return staging.write(dealt.mapInArrow(_search(every), "a long, b long, token long").distinct(), name)

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter("a is not null").select("a", "b")
        # Later turns have few pairs; the sets of all other texts stay where they are.
        own, _ = split_by_membership(sets, "id", pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")
        left = own.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        right = own.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(_verify, "a long, b long")

    near = candidates(meets, points.withColumn("part", F.col("id")), False, "near_0")
    # Later turns search some of the groups again, where a text can meet a partner that it wasn't paired with before.
    again = meets.join(near.filter("token is not null").select("token"), "token", "left_semi")
    again = staging.write(again, "again_0")
    wanted = near.filter("a is not null").select(F.explode(F.array("a", "b")).alias("id")).union(again.select("id"))
    # Only texts that can be in a candidate pair need their sets.
    needed, _ = split_by_membership(texts.filter("doc_id is not null"), "doc_id", wanted, "id")
    sets = staging.write(needed.mapInArrow(_sets, "id long, shingles binary"), "sets")
    # Links are written before they are joined, so that no task needs two Python workers at once.
    components, turn, every = connected_components(staging.write(linked(near), "first_links"), staging, "groups_0"), 0, False
    staging.drop("first_links")
    # Texts that aren't searched again keep their points where they are.
    points, _ = split_by_membership(points, "id", again, "id")
    # Each turn links every group with its nearest others, so large groups come together by few links.
    while not again.isEmpty():
        turn += 1
        parts = _with_parts(points, components)
        # Sets of members that are all joined by now have no pair to give; their points stay where they are.
        split = again.join(parts.select("id", "part"), "id").groupBy("token").agg(F.min("part").alias("a"), F.max("part").alias("b")).filter("a != b")
        near = candidates(again.join(split.select("token"), "token", "left_semi"), parts, every, f"near_{turn}")
        again = staging.write(again.join(near.filter("token is not null").select("token"), "token", "left_semi"), f"again_{turn}")
        new = staging.write(linked(near), f"links_{turn}")
        if new.isEmpty():
            # The nearest are all too far; what was held back is verified pair by pair.
            every = True
            continue
        # One link from each member to its group stands for all earlier ones.
        components = connected_components(components.select(F.col("id").alias("a"), F.col("component").alias("b")).union(new), staging, f"groups_{turn}")
        staging.drop(f"near_{turn}", f"links_{turn}")
        staging.drop_all(f"groups_{turn - 1}_")
    groups = classes.join(components, "id", "left").select("k1", "k2", "n", F.coalesce("component", "id").alias("component"))
    out = rows.select("doc_id", "n", "k1", "k2").join(groups, ["k1", "k2", "n"], "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
