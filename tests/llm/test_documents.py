"""Document operators against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from standin.llm import components, ngram_join, suffix_dedup
from standin.llm.components import connected_components
from standin.llm.exact_dedup import exact_duplicates
from standin.llm.line_dedup import drop_repeated_lines
from standin.llm.membership import split_by_membership
from standin.llm.ngram_join import similar_documents
from standin.llm.staging import Staging
from standin.llm.suffix_dedup import cut_repeats


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def groups_of(ids, links) -> dict[int, int]:
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 50), (61, 60), (60, 61)]
    edges = spark.createDataFrame([*edges, (None, 3), (4, None)], "a long, b long")
    for tasks in (1, 16):
        found = connected_components(edges.repartition(tasks), Staging(spark, "test")).collect()
        assert len(found) == 43
        assert dict(found) == {**dict.fromkeys(range(41), 0), 60: 60, 61: 60}


def test_components_joined_by_several_tasks(spark, monkeypatch):
    """Few edges to a task, so that the rest is rewired in rounds."""
    monkeypatch.setattr(components, "CHUNK", 4)
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long").repartition(16)
    assert dict(connected_components(edges, Staging(spark, "test")).collect()) == dict.fromkeys(range(41), 0)


def test_components_equal_union_find(spark):
    r = random.Random(3)
    links = [(r.randrange(3000), r.randrange(3000)) for _ in range(1400)]
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(12), Staging(spark, "test")).collect()
    want = groups_of(range(3000), links)
    ends = {i for a, b in links if a != b for i in (a, b)}
    assert len(found) == len(ends)
    assert dict(found) == {i: want[i] for i in ends}


def test_only_texts_concerned_are_moved(docs, monkeypatch):
    """Points of texts without copies, and shingles of texts that a later turn finds no pair for, stay where they are."""
    moved = {"point": [], "shingles": []}

    def split(rows, column, ids, name):
        parts = split_by_membership(rows, column, ids, name)
        for large in moved.keys() & set(rows.columns):
            moved[large].append(parts[0].count() / rows.count())
        return parts

    monkeypatch.setattr(ngram_join, "split_by_membership", split)
    monkeypatch.setattr(ngram_join, "FEW", 0)
    similar_documents(docs)
    assert len(moved["point"]) == 2 and moved["point"][0] < 0.3
    assert len(moved["shingles"]) > 1 and min(moved["shingles"]) < 0.5


@pytest.mark.parametrize("few", [2, 0])
def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch, few):
    """Also where no group may give all of its pairs at once."""
    monkeypatch.setattr(ngram_join, "FEW", few)
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups_of(ids, links)
    assert len(set(want.values())) < len(ids) - 60
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in ids}


def test_groups_without_more_pairs_are_searched_once(spark, monkeypatch):
    """Each text has one near copy, so one search finds all links."""
    made = []
    write = Staging.write
    monkeypatch.setattr(Staging, "write", lambda self, df, name: (made.append(name), write(self, df, name))[1])
    rows = [(2 * i + k, " ".join(f"w{i}x{j}" for j in range(60 + k))) for i in range(40) for k in (0, 1)]
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}
    assert not [name for name in made if name.startswith("links_")]


def test_exact_duplicates(docs, texts):
    same = defaultdict(list)
    for i, t in texts.items():
        same[lower(t)].append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicates(docs, salts=3).collect()}
    assert got == {i: (max(own), len(own), i == max(own), hashlib.sha256(t.encode()).hexdigest()) for t, own in same.items() for i in own}


def test_texts_that_share_a_digest_stay_apart(docs):
    weak = exact_duplicates(docs, salts=3, digest=lambda c: F.substring(F.sha2(c, 256), 1, 1))
    assert sorted(weak.collect()) == sorted(exact_duplicates(docs).collect())


def brute_cut(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = defaultdict(int)
    for d in data.values():
        for k in range(len(d) - length + 1):
            seen[d[k : k + length]] += 1
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d) + 1)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(d, gone) if not g)
        out[i] = (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    return out


@pytest.mark.parametrize("group", [2048, 3])
def test_repeated_strings_equal_brute_force(docs, texts, monkeypatch, group):
    """Also with nearly every group of occurrences counted as large."""
    monkeypatch.setattr(suffix_dedup, "GROUP", group)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeats(docs).collect()}
    assert got == brute_cut(texts, 200)


def test_repeated_lines(docs, texts):
    first, lines = {}, {i: (t or "").split("\n") for i, t in texts.items()}
    for i in sorted(lines):
        for k in range(len(lines[i]) - 2):
            first.setdefault(tuple(lines[i][k : k + 3]), (i, k))
    want = {}
    for i, own in lines.items():
        gone = {k + j for k in range(len(own) - 2) for j in range(3) if "".join(own[k : k + 3]).strip(" \t") and first[tuple(own[k : k + 3])] != (i, k)}
        want[i] = (None if texts[i] is None else "\n".join(x for k, x in enumerate(own) if k not in gone), len(gone))
    cut = drop_repeated_lines(docs)
    assert cut.columns == [*docs.columns, "n_lines_removed"]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in cut.collect()}
    assert got == want and any(n for _, n in want.values())


@pytest.mark.parametrize("operator", [similar_documents, exact_duplicates, drop_repeated_lines, cut_repeats])
def test_empty_tables_and_repeated_rows(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string, n long")
    assert operator(empty).count() == 0
    text = " ".join(f"word{i}" for i in range(80))
    rows = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, text, 0), (None, None, None)], "doc_id long, text string, n long")
    assert operator(rows).count() == 4


def test_repeated_lines_of_long_texts_and_any_column_names(spark):
    text = "\n".join(f"line {i}" for i in range(100_000))
    rows = [(1, text, 1, "a", None), (2, text + "\nend", 2, "b", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long, _lines string, _row array<int>")
    start = time.monotonic()
    got = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert time.monotonic() - start < 60
    assert [tuple(r) for r in got] == [(*rows[0], 0), (2, "end", 2, "b", [1], 100_000)]
