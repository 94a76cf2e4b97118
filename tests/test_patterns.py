"""Texts made from patterns with backreferences match them in full."""

from __future__ import annotations

import re

import pytest

from standin.functions.patterns import UnsupportedPattern, fill_pattern

PATTERNS = {
    r"(a|b)\1": 2,
    r"(a|b){3}\1": 8,
    r"(?:(a|b)|c){3}\1": 15,
    r"(?:(a|b)|\1c){3}": 12,
    r"(x)?\1": 1,
    r"(?:a|(b|d))\1": 2,
    r"([ab]){40}-\1": 100,
    r"(?:([ab])|c){0,40}-\1": 100,
    r"(?:([ab])\1){2}": 4,
    r"(?:(?:([ab])|c){2}\1){3}": 50,
    r"(\d)(?:\1[xy]){34}": 100,
    r"((a|b)c)+\2\1": 50,
}


@pytest.fixture(scope="module")
def made(spark):
    columns = [fill_pattern(p, ["id"], 5, f"p{i}").alias(f"v{i}") for i, p in enumerate(PATTERNS)]
    rows = spark.range(400).select(*columns).collect()
    return {p: [r[i] for r in rows] for i, p in enumerate(PATTERNS)}


@pytest.mark.parametrize("pattern", PATTERNS)
def test_every_text_matches_in_full(made, pattern):
    assert [v for v in made[pattern] if v is None or not re.fullmatch(pattern, v)] == []
    assert len(set(made[pattern])) >= PATTERNS[pattern]


def test_a_pattern_that_nothing_matches_gives_null(spark):
    assert {r[0] for r in spark.range(3).select(fill_pattern(r"(?:(a)){0}b\1", ["id"], 1, "t")).collect()} == {None}


def test_references_out_of_reach_are_refused(spark):
    with pytest.raises(UnsupportedPattern):
        fill_pattern(r"(?:(a|b)|\1c){40}", ["id"], 1, "t")
