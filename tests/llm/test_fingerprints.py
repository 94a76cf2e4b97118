"""Fingerprints: equal texts agree, edits move few bits, and the search misses no close pair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from standin.llm.fingerprints import BITS, fingerprints, fingerprints_within, likeness


@pytest.fixture(scope="module")
def found(spark, docs):
    return {r["doc_id"]: r["fingerprint"] for r in fingerprints(docs).collect()}


def _distance(a: str, b: str) -> int:
    return bin(int(a, 16) ^ int(b, 16)).count("1")


def test_equal_texts_agree(found, texts):
    assert set(found) == set(texts) and {len(f) for f in found.values()} == {BITS // 4}
    of = {}
    for doc, text in texts.items():
        assert of.setdefault((text or "").lower(), found[doc]) == found[doc]
    assert of[""] == "0" * (BITS // 4)


def test_unlike_texts_differ_and_edited_ones_stay_close(spark):
    words = [f"word{i * 7919 % 1000}" for i in range(600)]
    rows = [(1, " ".join(words[:300])), (2, " ".join(words[:200] + words[300:400])), (3, " ".join(words[300:]))]
    own = {r["doc_id"]: r["fingerprint"] for r in fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pairs = spark.createDataFrame([(own[1], own[k]) for k in (1, 2, 3)], "a string, b string")
    same, edited, other = (r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and 0.5 < edited < 0.85 and other < 0.3


@pytest.mark.parametrize("radius", [0, 7, 20])
def test_search_finds_all_close_pairs(spark, found, radius):
    own = sorted(set(found.values()))
    # Neighbours at every distance around the radius.
    near = [f"{int(f, 16) ^ sum(1 << (i * 37 % BITS) for i in range(k)):064x}" for k, f in enumerate(own[:30])]
    stored = spark.createDataFrame([(f,) for f in [*own, *near, *near, None]], "fingerprint string")
    queries = spark.createDataFrame([(f,) for f in [*own[:60], None]], "fingerprint string")
    got = [tuple(r) for r in fingerprints_within(queries, stored, radius).collect()]
    want = {(a, b, _distance(a, b)) for a in own[:60] for b in {*own, *near} if _distance(a, b) <= radius}
    assert len(got) == len(set(got)) and set(got) == want


def test_empty_table(spark):
    assert fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
