"""Find and cut every long string that a corpus holds more than once.

Sampled suffixes: in any run of ``length`` bytes the k-gram of least hash is an
anchor, so equal strings have equal anchors at equal places, and only suffixes that
start at a repeated anchor need sorting. The suffixes of one anchor form an enhanced
suffix array. A stack scan over their common prefixes gives the tree of intervals,
each a repeated string with all its occurrences; how far the occurrences also agree
to the left gives the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from standin.llm.membership import split_by_membership
from standin.llm.staging import Staging
from standin.llm.textops import BASE_INVERSE, fixed_bytes, mix, powers, prefix_hash, text_blocks, whole_groups

GRAM = 50
#: Occurrences of one anchor that a task sorts, some 12 MB of text. Larger groups are handled by counting whole strings.
GROUP = 1 << 15
#: Stands for what lies before or after a text; UTF-8 has no such byte.
OUTSIDE = np.uint8(255)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position."""
    p = prefix_hash(data)
    n = len(data) - size + 1
    return mix((p[size:] - p[:n]) * powers(BASE_INVERSE, n)) if n > 0 else p[:0]


def _anchor_of(grams: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` grams, the place of the least one, the first of equals."""
    low = np.uint64(0xFFFFFFFF)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    return (least & low).astype(np.int64)


def _anchors(length: int):
    """Distinct anchors of each text: hash, document and place."""

    def run(batches):
        for batch in batches:
            for row, _end, data, offsets in text_blocks(batch["text"]):
                grams = _gram_hashes(data, GRAM)
                if len(data) < length:
                    continue
                at = _anchor_of(grams, length - GRAM + 1)
                # Windows that reach into the next text don't count.
                text = np.searchsorted(offsets, np.arange(len(at)), "right") - 1
                own = np.arange(len(at)) + length <= offsets[text + 1]
                at = np.unique(at[own])
                text = np.searchsorted(offsets, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[at].view(np.int64)), batch["doc_id"].take(pa.array(row + text)), pa.array(at - offsets[text])], ["anchor", "id", "at"]
                )

    return run


def _contexts(length: int):
    """The bytes around each repeated anchor, as far as a string of ``length`` with it can reach."""
    left = length - GRAM

    def run(batches):
        for batch in batches:
            for text, doc, spots in zip(batch["text"], batch["id"].to_pylist(), batch["spots"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                spots = spots.values
                at, anchor = spots.field("at").to_numpy(), spots.field("anchor")
                for i in range(0, len(at), 4096):
                    part = at[i : i + 4096]
                    place = part[:, None] + np.arange(-left, length)
                    bytes_ = np.where((place >= 0) & (place < len(data)), data[np.clip(place, 0, len(data) - 1)], OUTSIDE)
                    around = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((np.arange(len(part) + 1) * (left + length)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(bytes_))])
                    yield pa.RecordBatch.from_arrays(
                        [anchor.slice(i, len(part)), pa.array(np.full(len(part), doc)), pa.array(part), pa.array(np.minimum(part, left)), pa.array(np.minimum(len(data) - part, length)), around],
                        ["anchor", "id", "at", "before", "after", "around"],
                    )

    return run


def _agree(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Length of the common beginning of paired rows."""
    differ = x != y
    return np.where(differ.any(1), differ.argmax(1), x.shape[1])


def _intervals(common: np.ndarray) -> list[tuple[int, int, int]]:
    """Stack scan over the common prefixes of neighbours: (first, end, length) of every interval of the tree."""
    out, stack = [], []
    for i, h in enumerate([*common.tolist(), 0], 1):
        first = i - 1
        while stack and stack[-1][1] > h:
            first, height = stack.pop()
            out.append((first, i, height))
        if h and (not stack or stack[-1][1] < h):
            stack.append((first, h))
    return out


def _repeats(length: int):
    """Stretches covered by maximal repeats of at least ``length`` bytes, for each occurrence of an anchor."""
    reach = length - GRAM

    def spans(left, right, before, after, members):
        """Widest repeats of one group as (member, bytes before, bytes after)."""
        order = members[np.lexsort(right[members].view(">u8").T[::-1])]
        for a, b, height in _intervals(_agree(right[order[:-1]], right[order[1:]])):
            own = order[a:b]
            if len(own) > 2:
                own = own[np.lexsort(left[own].view(">u8").T[::-1])]
            back = _agree(left[own[:-1]], left[own[1:]])
            # The interval extends to the left by what a member shares with either neighbour.
            # Rows that agree beyond the end of their texts end at the same place.
            back = np.minimum(np.maximum(np.append(back, 0), np.append(0, back)), before[own])
            ahead = np.minimum(height, after[own])
            on = back + ahead >= length
            if on.any():
                yield own[on], back[on], ahead[on]

    def run(batches):
        for table, bounds in whole_groups(batches, ["anchor"], 1 << 13):
            around = fixed_bytes(table["around"], "u1").reshape(-1, reach + length)
            before, after, at = (table[c].to_numpy() for c in ("before", "after", "at"))
            left = np.zeros((len(around), -(-reach // 8) * 8), np.uint8)
            left[:, :reach] = around[:, reach - 1 :: -1] if reach else 0
            right = np.zeros((len(around), -(-length // 8) * 8), np.uint8)
            right[:, :length] = around[:, reach:]
            size, found = np.diff(bounds), []
            two = bounds[:-1][size == 2]
            back = np.minimum(_agree(left[two], left[two + 1]), before[two])
            ahead = np.minimum(_agree(right[two], right[two + 1]), after[two])
            on = back + ahead >= length
            found += [(two[on] + k, back[on], ahead[on]) for k in (0, 1)]
            for g in np.flatnonzero(size > 2):
                found += spans(left, right, before, after, np.arange(bounds[g], bounds[g + 1]))
            who, back, ahead = (np.concatenate(c) for c in zip(*found))
            # All repeats of an occurrence hold its anchor, so together they are one stretch.
            most = np.zeros((2, len(at)), np.int64)
            np.maximum.at(most[0], who, back)
            np.maximum.at(most[1], who, ahead)
            who = np.unique(who)
            back, ahead = most[:, who]
            yield pa.RecordBatch.from_arrays([table["id"].combine_chunks().take(pa.array(who)), pa.array(at[who] - back), pa.array(at[who] + ahead)], ["id", "start", "end"])

    return run


def _strings(length: int):
    """Strings of ``length`` bytes that hang on an anchor, for groups too large to sort in one place.

    Strings are combined before they are dealt out: for one that a task holds twice, a row
    with its hash and ``n`` = 2, and rows without a hash for the stretches that such strings
    cover; for any other, a row with ``n`` = 1 and its place.
    """
    reach = length - GRAM

    def run(batches):
        for batch in batches:
            around = np.frombuffer(b"".join(batch["around"].to_pylist()), np.uint8).reshape(-1, reach + length)
            before, after, at, ids = (batch[c].to_numpy() for c in ("before", "after", "at", "id"))
            for i in range(0, len(around), 2048):
                part = around[i : i + 2048]
                strings = _gram_hashes(part.ravel(), length)
                # Starts whose string lies in the text and has this anchor as its own.
                anchor = _anchor_of(_gram_hashes(part.ravel(), GRAM), length - GRAM + 1)
                row = np.repeat(np.arange(len(part)), reach + 1)
                start = np.tile(np.arange(reach + 1), len(part))
                flat = row * (reach + length) + start
                on = (start >= reach - before[i + row]) & (start + length <= reach + after[i + row]) & (anchor[flat] == row * (reach + length) + reach)
                row, start, flat = i + row[on], start[on], flat[on]
                found, which, n = np.unique(strings[flat].view(np.int64), return_inverse=True, return_counts=True)
                once = n[which] == 1
                yield _string_rows(strings[flat[once]].view(np.int64), 1, ids[row[once]], at[row[once]] - reach + start[once], length)
                yield _string_rows(found[n > 1], 2, None, None, length)
                row, start = row[~once], start[~once]
                first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))[: len(row)])
                last = np.append(first[1:], len(row))[: len(first)] - 1
                place = at[row[first]] - reach + start[first]
                yield _string_rows(None, 0, ids[row[first]], place, length + start[last] - start[first])

    return run


def _string_rows(string, n: int, ids, start, length) -> pa.RecordBatch:
    size = len(ids if string is None else string)
    end = None if start is None else start + length
    columns = [pa.nulls(size, pa.int64()) if c is None else pa.array(c, pa.int64()) for c in (string, np.full(size, n), ids, start, end)]
    return pa.RecordBatch.from_arrays(columns, ["string", "n", "id", "start", "end"])


def repeated_spans(texts: DataFrame, staging: Staging, length: int = 200) -> DataFrame:
    """Bytes covered by strings of ``length`` bytes that also start elsewhere, in any text or the same one.

    ``texts`` has ``doc_id`` (long, not null) and ``text``. Returns ``id`` and ``spans``, (start, end) pairs
    sorted by start, for documents that have some.
    """
    anchors = staging.write(texts.mapInArrow(_anchors(length), "anchor long, id long, at long"), "anchors")
    again = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    spots = staging.write(anchors.join(again, "anchor"), "spots")
    staging.drop("anchors")

    def around(wanted: DataFrame, find, schema: str) -> DataFrame:
        """What ``find`` makes of the bytes around each anchor, in the same worker that reads them."""
        own = wanted.groupBy("id").agg(F.collect_list(F.struct("anchor", "at")).alias("spots"))
        concerned, _ = split_by_membership(texts, "doc_id", wanted, "id")
        joined = concerned.join(own, F.col("doc_id") == F.col("id")).select("id", F.col("text").cast("binary").alias("text"), "spots")
        contexts = _contexts(length)
        return joined.mapInArrow(lambda batches: find(contexts(batches)), schema)

    small = around(spots.filter(F.col("n") <= GROUP), iter, "anchor long, id long, at long, before long, after long, around binary").repartition("anchor").sortWithinPartitions("anchor")
    spans = small.mapInArrow(_repeats(length), "id long, start long, end long")
    large = spots.filter(F.col("n") > GROUP)
    if not large.isEmpty():
        strings = around(large, _strings(length), "string long, n long, id long, start long, end long")
        strings = staging.write(strings, "strings")
        twice = strings.filter("n > 0").groupBy("string").agg(F.sum("n").alias("held")).filter("held > 1").select("string")
        spans = spans.union(strings.filter("n = 0").select("id", "start", "end"))
        spans = spans.union(strings.filter("n = 1").join(twice, "string").select("id", "start", "end"))
    spans = staging.write(spans.distinct(), "spans")
    staging.drop_all("spots")
    staging.drop_all("strings")
    return spans.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint runs of spans sorted by start; spans that touch are one run."""
    reach = np.maximum.accumulate(end)
    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    return list(zip(start[first].tolist(), reach[np.append(first[1:], len(reach)) - 1].tolist()))


def _cut(batches):
    for batch in batches:
        kept, size, removed, runs = [], [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            data = memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b"")
            own = _merged(spans.values.field("start").to_numpy(), spans.values.field("end").to_numpy()) if spans.is_valid else []
            edges = [0, *(x for run in own for x in run), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            size.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            runs.append(len(own))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (size, removed, runs)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """The remaining bytes as text. A cut can fall inside a character; what is left of that one goes too."""
    return kept.map(lambda data: bytes(data).decode("utf-8", "ignore"), na_action="ignore")


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` UTF-8 bytes which also starts anywhere else.

    Strings are judged on the input, never cross texts, and may overlap their own
    copies. Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept`` (binary: the remaining bytes end to end). A null text is empty. ``doc_id``
    must be a whole number; rows without one lose nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(texts.filter("doc_id is not null"), Staging(docs.sparkSession, "suffix-dedup"), length)
    # Texts that lose nothing stay where they are.
    concerned, rest = split_by_membership(texts, "doc_id", spans, "id")
    joined = concerned.join(spans, F.col("doc_id") == F.col("id"), "left")
    rest = rest.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    cut = [x.select("doc_id", F.col("text").cast("binary").alias("text"), "spans").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary") for x in (joined, rest)]
    return cut[0].union(cut[1])
