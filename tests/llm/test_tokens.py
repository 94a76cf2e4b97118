"""Encoding, token counts and packing against the public tokenizer libraries and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from standin.llm.byte_bpe import ByteBPE, encode_documents, token_digests
from standin.llm.packing import encoded, pack_documents, special_tokens
from standin.llm.token_counts import section_token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def bpe():
    return ByteBPE(vocabulary("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def test_slices_and_merges_equal_the_library(bpe, library):
    r = random.Random(3)
    texts = ["".join(r.choice(" '  \n\tstrevlmdaé1!%　日🙂́") for _ in range(r.randint(0, 40))) for _ in range(5000)]
    texts += ["", "'s", "don't'll", "a" * 3000, "abc" * 400 + "  ", "<|endoftext|>", "x" * 300 + " 's"]
    got = [ids[a:b].tolist() for _, ids, bounds, _ in bpe.encode_column(pa.array(texts)) for a, b in zip(bounds[:-1], bounds[1:])]
    assert got == [library.encode_ordinary(t) for t in texts]


def test_decoding_gives_the_text_back(docs, texts, library):
    for r in encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken")).collect():
        text = texts[r.doc_id] or ""
        assert bytes(r.decoded) == text.encode() and r.token_ids == library.encode_ordinary(text) and r.n_tokens == len(r.token_ids)
    assert token_digests(docs.limit(0), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_digests_equal_the_library(docs, texts, library):
    def sha(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in token_digests(docs, vocabulary("byte_bpe_50k.tiktoken")).collect()}
    ids = {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert got == {i: (len(own), sha(" ".join(map(str, own)).encode()), sha((texts[i] or "").encode())) for i, own in ids.items()}


def test_special_strings_are_one_token_when_packed(bpe):
    """The marker of a text's end may stand anywhere in made-up texts."""
    path = vocabulary("byte_bpe_50k.json")
    own, mark = Tokenizer.from_file(path), "<|endoftext|>"
    texts = ["plain", None, f"a {mark} b", mark, mark * 3, "", f"x{mark}", f"{mark}y's", "<|endoftext|", f" <{mark}> \n{mark} "]
    got = [ids[a:b].tolist() for _, ids, bounds in encoded(bpe, pa.array(texts), special_tokens(path)) for a, b in zip(bounds[:-1], bounds[1:])]
    assert got == [own.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_tokens_of_lines_add_up(docs, texts, library, crossing):
    got = {(r.doc_id, r.section): (r.start, r.length, r.n_tokens) for r in section_token_counts(docs, vocabulary("byte_bpe_50k.tiktoken"), crossing).collect()}
    want = {}
    for i, t in texts.items():
        data, start = (t or "").encode(), 0
        lines = data.splitlines(keepends=True) if b"\r" not in data else None
        held = []
        for k, line in enumerate(lines or [b""]):
            held.append([start, len(line), 0])
            start += len(line)
        at = 0
        for token in library.encode_ordinary(t or ""):
            size = len(library.decode_single_token_bytes(token))
            place = at if crossing == "first" else at + size - 1
            next(h for h in reversed(held) if h[0] <= place)[2] += 1
            at += size
        want |= {(i, k): tuple(h) for k, h in enumerate(held)}
    assert got == want


def test_packing_covers_every_token_once(docs, texts):
    own = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    ids = {i: own.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    pieces = pack_documents(docs, vocabulary("byte_bpe_50k.json"), longest=512).collect()
    assert pack_documents(docs.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0
    taken, windows = {}, {}
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
        taken.setdefault(p.doc_id, []).append((p.start, p.length))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length, p.tier))
    for spans, whole in [*((taken[i], len(ids[i])) for i in ids), *((w, w[0][2]) for w in ([x for x in v] for v in windows.values()))]:
        at = 0
        for start, length, *_ in sorted(spans):
            assert start == at
            at += length
        assert at == whole
    assert all(w[0][2] & (w[0][2] - 1) == 0 and w[0][2] <= 512 for w in windows.values())


def test_packing_splits_the_rest_once_per_task(spark):
    """Several blocks of text in one task leave one window of each small size at most."""
    docs = spark.createDataFrame([(i, "a" + " a" * 1498) for i in range(1500)], "doc_id long, text string").coalesce(1)
    tiers = [r.tier for r in pack_documents(docs, vocabulary("byte_bpe_50k.json")).select("sequence_id", "tier").distinct().collect()]
    assert sum(tiers) == 1500 * 1500
    small = [t for t in tiers if t < 2048]
    assert len(small) == len(set(small))
