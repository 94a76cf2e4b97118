"""Toxicity classifier that scores a sentence alike whichever group it mentions.

The model is a logistic regression on the words of a text and their beginnings.
During training every labelled text that mentions a group is scored a second time
with the mention swapped for another group of its kind, and the difference is
penalised. A group's name then carries no weight of its own, so neutral mentions
aren't taken for abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.textops import LOWER, PLACE, prefix_hash, span_hash, text_blocks

#: Terms that can stand in for one another, per kind and language.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["black", "white", "asian", "latino"],
    ["immigrants", "refugees", "citizens"],
    ["frauen", "männer"],
    ["mujeres", "hombres"],
    ["femmes", "hommes"],
]
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
BEGINNINGS = (3, 4, 5, 6)
BITS = 22


def word_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, texts, text index, feature) for blocks: hashes of words and of their first letters."""
    for row, _end, data, offsets in text_blocks(column):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = WORD[data]
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edge[::2], edge[1::2]
        text = np.searchsorted(offsets, starts, "right") - 1
        prefix = prefix_hash(LOWER[data])
        ids, texts = [span_hash(prefix, starts, ends) + PLACE[0]], [text]
        for size in BEGINNINGS:
            long = ends - starts >= size
            ids.append(span_hash(prefix, starts[long], starts[long] + size))
            texts.append(text[long])
        yield row, len(offsets) - 1, np.concatenate(texts), np.concatenate(ids) >> np.uint64(64 - BITS)


def _distinct_pairs(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features, as text indexes and features."""
    pairs = np.sort(text << BITS | feature.astype(np.int64))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
    return pairs >> BITS, pairs & (1 << BITS) - 1


def _presence(column: pa.Array, known: np.ndarray) -> np.ndarray:
    """Matrix of texts by known features, 1 where a text has the feature; known: column of each feature, or -1."""
    out = np.zeros((len(column), int(known.max(initial=-1)) + 1), np.float32)
    for row, _, text, feature in word_features(column):
        at = known[feature]
        out[row + text[at >= 0], at[at >= 0]] = 1
    return out


def swap_identity_terms(text: str, terms: list[list[str]] = IDENTITY_TERMS) -> str:
    """The text with every identity term replaced by the next of its kind."""
    following = {w: kind[(i + 1) % len(kind)] for kind in terms for i, w in enumerate(kind)}
    return re.sub(r"\w+", lambda m: following.get(m[0].lower(), m[0]), text)


def fit(texts: pa.Array, labels: np.ndarray, terms: list[list[str]] = IDENTITY_TERMS, fairness: float = 10.0, features: int = 2048, steps: int = 300) -> np.ndarray:
    """Train on labelled texts; returns a weight for each hashed feature, the intercept last.

    ``fairness`` weighs the squared change of score between a text and its swapped form.
    """
    y = labels.astype(np.float32)
    n, positive = len(y), float(y.sum())
    seen, seen_toxic = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for row, _, text, feature in word_features(texts):
        text, feature = _distinct_pairs(text, feature)
        seen += np.bincount(feature, minlength=1 << BITS)
        seen_toxic += np.bincount(feature, weights=y[row + text], minlength=1 << BITS)
    often = np.flatnonzero((seen >= 3) & (seen < n))
    seen, seen_toxic = seen[often], seen_toxic[often]
    expected = seen * positive / max(n, 1)
    spread = expected * (1 - positive / max(n, 1)) * (1 - seen / max(n, 1)) + 1e-9
    score = (seen_toxic - expected) ** 2 / spread
    best = np.argsort(-score, kind="stable")[:features]
    chosen = often[best[score[best] > 15]]
    known = np.full(1 << BITS, -1, np.int32)
    known[chosen] = np.arange(len(chosen))
    x = _presence(texts, known)
    mentions = pc.match_substring_regex(texts, r"\b(?:" + "|".join(w for kind in terms for w in kind) + r")\b", ignore_case=True)
    at = np.flatnonzero(mentions.fill_null(False))
    swapped = [(i, s) for i, t in zip(at, texts.take(pa.array(at)).to_pylist()) if (s := swap_identity_terms(t, terms)) != t]
    change = np.zeros((0, x.shape[1]), np.float32)
    if swapped:
        change = x[[i for i, _ in swapped]] - _presence(pa.array([s for _, s in swapped]), known)
    # Few features change with a mention; the others add nothing to the penalty.
    touched = np.flatnonzero(change.any(0))
    change = change[:, touched].astype(np.float64)
    balance = np.where(y == 1, 0.5 * n / max(positive, 1), 0.5 * n / max(n - positive, 1)) / max(n, 1)
    w, bias = np.zeros(x.shape[1]), 0.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        error = balance * (1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32) + bias, -30, 30))) - y)
        slope = np.append(x.T @ error.astype(np.float32) + 1e-4 * w, error.sum())
        if len(touched):
            slope[touched] += fairness * (change.T @ (change @ w[touched])) / len(change)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[chosen], weights[-1] = w, bias
    return weights


def held_out(doc_id):
    """Whether a document is kept from training: a third of them, by a checksum of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(docs: DataFrame, labelled: DataFrame, labels: DataFrame, sample: int = 12_000, threshold: float = 0.7) -> DataFrame:
    """Score every whole text for toxicity.

    Trains on at most ``sample`` labelled rows (``labels``: ``doc_id``, ``toxic`` 0 or 1; texts from
    ``labelled``), chosen by a hash of ``doc_id`` among those not held out. Returns ``doc_id``, ``held_out``,
    ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on). Null and empty texts get the score of a
    text without known words. With no labels of one kind, every score is 0 or 1 as the labels are; with no
    labels at all it is 0.
    """
    spark = docs.sparkSession
    ids = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    ids = ids.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    table = labelled.select("doc_id", F.col("text").cast("string").alias("text")).filter("text is not null").join(F.broadcast(ids), "doc_id").orderBy("doc_id").toArrow()
    y = table["toxic"].to_numpy()
    if len(y) and 0 < y.sum() < len(y):
        weights = fit(table["text"].combine_chunks(), y)
    else:
        weights = np.zeros((1 << BITS) + 1, np.float32)
        weights[-1] = 30 if len(y) and y[0] else -30
    used = np.flatnonzero(weights[:-1])
    model = spark.sparkContext.broadcast((used, weights[used], float(weights[-1])))

    def score(batches):
        used, values, bias = model.value
        weight = np.zeros(1 << BITS, np.float32)
        weight[used] = values
        for batch in batches:
            for row, n, text, feature in word_features(batch["text"]):
                own = np.flatnonzero(weight[feature])
                text, feature = _distinct_pairs(text[own], feature[own])
                total = np.bincount(text, weights=weight[feature], minlength=n) + bias
                yield pa.RecordBatch.from_arrays([batch["doc_id"][row : row + n], pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, f"doc_id {kind}, score double")
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
