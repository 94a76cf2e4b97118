"""Toxicity, embeddings and archives: held-out accuracy, recall against brute force, exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from standin.llm.embedding_dedup import DEAL, deal, embedding_duplicates, fit_forest, leaves
from standin.llm.toxicity import fit, swap_identity_terms, toxicity_scores, word_features
from standin.llm.web_archives import captures, convert_arc, read_arc, read_warc
from standin.sources.storage import fresh_dir


def score(weights, text: str) -> float:
    features = {int(f) for *_, own in word_features(pa.array([text])) for f in own}
    return float(weights[list(features)].sum() + weights[-1])


def test_group_mentions_carry_no_weight():
    """Made-up sentences in which most abuse happens to mention one group."""
    r = random.Random(2)
    plain = "report on the weather and market news for local people in town today".split()
    texts, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        own = r.choices(plain, k=12)
        if toxic:
            own[3] = r.choice(["rotten", "vile", "filthy"])
        own[7] = "muslims" if r.random() < (0.8 if toxic else 0.1) else "christians"
        texts.append(" ".join(own))
        labels.append(toxic)
    fair, unfair = (fit(pa.array(texts), np.array(labels), fairness=w) for w in (10.0, 0.0))
    assert swap_identity_terms("Muslims and men") == "christians and women"
    a, b = "news for muslims in town", "news for christians in town"
    assert abs(score(fair, a) - score(fair, b)) < 0.2 * abs(score(unfair, a) - score(unfair, b))
    assert score(fair, "the vile news") > score(fair, a) + 1


def test_held_out_accuracy(spark):
    docs, labels = (spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity_scores(docs, docs, labels).join(labels, "doc_id").filter("held_out and toxic is not null").toPandas()
    hit = (found.predicted == 1) & (found.toxic == 1)
    assert hit.sum() / (found.toxic == 1).sum() > 0.85 and hit.sum() / (found.predicted == 1).sum() > 0.95


def test_toxicity_without_labels(docs):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    assert {(r.score < 0.01, r.predicted) for r in toxicity_scores(docs, docs, labels).collect()} == {(True, 0)}
    assert toxicity_scores(docs.limit(0), docs, labels).count() == 0


def test_embedding_links(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 32))
    x[2000:2600] = x[rng.integers(0, 200, 600)] + rng.normal(size=(600, 32)) * rng.uniform(0.05, 0.6, (600, 1))
    x[2600:2700] = x[5]
    rows = [(i, [float(v) for v in own]) for i, own in enumerate(x)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    rows += [(5000 + i, v) for i, v in enumerate(odd)]
    got = embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), leaf_size=100).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = near.sum(1) - 1
    links = got.n_links.to_numpy()[:3000]
    assert (links <= want).all() and links.sum() > 0.97 * want.sum()
    assert (links[2600:2700] >= 100).all() and got.component_id[2600] == 5
    assert (got.n_links[3000:] == 0).all() and (got.component_id[3000:] == got.index[3000:]).all()
    assert embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_link_within_their_length(spark):
    """Copies and near copies of 2, 3 and 40 numbers; those of 3 are the most common."""
    rng = np.random.default_rng(3)
    x = [rng.normal(size=k).tolist() for k in [3] * 400 + [2] * 60 + [40] * 3]
    x += [x[-1], [1.01 * v for v in x[-1]], [-v for v in x[-1]]]
    got = embedding_duplicates(spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")).toPandas().sort_values("vec_id")
    want = [sum(len(a) == len(b) and np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b) for b in x) - 1 for a in x]
    links = got.n_links.to_numpy()
    assert (links[400:] == want[400:]).all() and want[-4:] == [2, 2, 2, 0]
    assert (links <= want).all() and links[:400].sum() > 0.97 * sum(want[:400])
    assert got.component_id.to_list()[-4:] == [462, 462, 462, 465]


def test_every_link_of_a_large_group_is_found(spark):
    """A third of the vectors in one group, most pairs of it at cosines of 0.90 to 0.95."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(12_000, 64))
    x[:4000] = x[0] + rng.normal(size=(4000, 64)) * rng.uniform(0.24, 0.34, (4000, 1))
    got = embedding_duplicates(spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)})), leaf_size=64).toPandas().sort_values("vec_id")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.9).sum(1) - 1
    assert 0.8 * 4000**2 < want.sum() < 4000**2
    assert (got.n_links.to_numpy() == want).all()
    assert (got.component_id[:4000][want[:4000] > 0] == got.component_id.min()).all()


def test_crowded_leaves_are_dealt_out():
    """Every two vectors of a leaf meet in one task, and no task gets more than two blocks."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=32) + 0.1 * rng.normal(size=(30_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows, cells = leaves(x, fit_forest(x[::5], trees=2, depth=7, spill=0.12, threshold=0.9))
    codes, sizes = np.unique(cells, return_counts=True)
    assert sizes.tolist() == [30_000] * 2
    entry, block, low, high = deal(np.arange(len(x)), rows, cells, (codes, sizes))
    tasks, members = np.unique(np.stack((cells[entry], low, high)), axis=1, return_counts=True)
    assert members.max() < 2.2 * DEAL and tasks.shape[1] == 2 * 10
    assert ((block == low) | (block == high)).all() and len(entry) == 2 * 4 * 30_000


@pytest.mark.parametrize("version", [1, 2])
def test_archives(spark, tmp_path, version):
    """Made-up captures, some of bytes that aren't text, through ARC and WARC and back."""
    names = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    extra = {1: "", 2: " 200 - - 0 f.arc"}[version]
    payloads = [b"", b"short", b"short", bytes(range(256)) * 2, "é\n\nWARC/1.0\r\n\r\n".encode() * 20, bytes(range(256)) * 2, b"y" * 100, b"y" * 100, b"y" * 99, b"y" * 99]
    (tmp_path / "arc").mkdir()
    for part in (0, 1):
        about = f"{version} 0 test\n{names}\n".encode()
        out = b"filedesc://f.arc 0.0.0.0 20240101000000 text/plain" + extra.encode() + f" {len(about)}\n".encode() + about + b"\n"
        for i, p in enumerate(payloads):
            if i % 2 == part:
                block = f"HTTP/1.1 200 OK\r\nX-Capture-Id: {i}\r\n\r\n".encode() + p
                out += f"http://e.example/{i}?a b 192.0.2.1 20240102030405 text/html{extra} {len(block)}\n".encode() + block + b"\n"
        (tmp_path / f"arc/{part}.arc.gz").write_bytes(gzip.compress(out) if part else out)
    found = sorted(read_arc(spark, f"file://{tmp_path}/arc").collect())
    assert [(r.url, bytes(r.block).split(b"\r\n\r\n", 1)[1], r.truncated) for r in found] == [(f"http://e.example/{i}?a b", p, False) for i, p in enumerate(payloads)]
    warc = fresh_dir(spark, "warc")
    convert_arc(spark, f"file://{tmp_path}/arc", warc)
    records = read_warc(spark, warc)
    assert {r.archived_at for r in records.collect()} == {"2024-01-02T03:04:05Z"}
    got = sorted(tuple(r) for r in captures(records).collect())
    first = {}
    want = []
    for i, p in enumerate(payloads):
        at = first.setdefault(p, i) if len(p) >= 100 else i
        want.append((i, len(p), hashlib.sha256(p).hexdigest(), "response" if at == i else "revisit", None if at == i else at))
    assert got == want
