"""Byte-level BPE over whole columns of text, without a regular expression.

The split pattern of the public rank files is a small automaton: whether a
character starts a new slice depends on its class and on one of eight states.
Each character is therefore a function from state to state. Functions compose
associatively, so fixed-length runs of characters are composed side by side,
the runs are chained, and a second sweep from the known states marks every
boundary. Slices are hashed in place; a slice seen before takes its token ids
from a cache, a new one goes through pair merging once.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from standin.llm.textops import prefix_hash, span_hash, text_blocks

#: Character classes; the two apostrophes are those that begin 's 't 'm 'd and 're 've 'll.
LETTER, NUMBER, OTHER, APOSTROPHE_1, APOSTROPHE_2, JOINING_SPACE, LAST_SPACE, INNER_SPACE = range(8)
#: States after a character: what, if anything, the next one may continue.
CLOSED, LETTERS, NUMBERS, OTHERS, JOINING, SPACES, ONE_MORE, TWO_MORE = range(8)
#: The Unicode White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: class -> (states that the character continues, state after it)
_RULES = {
    LETTER: ({LETTERS: LETTERS, JOINING: LETTERS, ONE_MORE: CLOSED, TWO_MORE: ONE_MORE}, LETTERS),
    NUMBER: ({NUMBERS: NUMBERS, JOINING: NUMBERS}, NUMBERS),
    OTHER: ({OTHERS: OTHERS, JOINING: OTHERS}, OTHERS),
    APOSTROPHE_1: ({OTHERS: OTHERS, JOINING: OTHERS}, ONE_MORE),
    APOSTROPHE_2: ({OTHERS: OTHERS, JOINING: OTHERS}, TWO_MORE),
    JOINING_SPACE: ({}, JOINING),
    LAST_SPACE: ({}, CLOSED),
    INNER_SPACE: ({SPACES: SPACES}, SPACES),
}
#: Row 8 + class is for the first character of a text, whatever came before it.
NEXT = np.zeros((16, 8), np.uint8)
STARTS = np.ones((16, 8), bool)
for _c, (_continued, _new) in _RULES.items():
    NEXT[_c], NEXT[8 + _c] = _new, _new
    for _s, _after in _continued.items():
        NEXT[_c, _s], STARTS[_c, _s] = _after, False
CONSTANT = (NEXT == NEXT[:, :1]).all(1)

RUN = 256
CACHE_BITS = 19
SHORT = 40
NONE = np.iinfo(np.int32).max


@functools.cache
def _classes() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        k = unicodedata.category(chr(c))[0]
        if k == "L":
            kinds[c] = LETTER
        elif k == "N":
            kinds[c] = NUMBER
    kinds[WHITE_SPACE] = INNER_SPACE
    return kinds


def _symbols(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Class of each character with what follows it taken into account; firsts: where texts begin."""
    kinds = _classes()[points]
    n = len(points)
    begins = np.zeros(n + 3, bool)
    begins[firsts] = True
    begins[n:] = True
    space = np.append(kinds == INNER_SPACE, True)
    before_word = (kinds == INNER_SPACE) & ~space[1:] & ~begins[1 : n + 1]
    kinds[before_word] = LAST_SPACE
    kinds[before_word & (points == 32)] = JOINING_SPACE
    at = np.flatnonzero(points == 39)
    padded = np.append(points, [0, 0]).astype(np.int64)
    one, two = padded[at + 1], padded[at + 2]
    one[begins[at + 1]] = 0
    two[begins[at + 1] | begins[at + 2]] = 0
    kinds[at[np.isin(one, [ord(c) for c in "stmd"])]] = APOSTROPHE_1
    pair = one * 0x110000 + two
    kinds[at[np.isin(pair, [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])]] = APOSTROPHE_2
    kinds[firsts[firsts < n]] += 8
    return kinds


def slice_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Indexes of the characters that start a slice; ``firsts`` are where texts begin."""
    n = len(points)
    if n == 0:
        return np.zeros(0, np.int64)
    runs = -(-n // RUN)
    symbols = np.full(runs * RUN, LAST_SPACE, np.uint8)
    symbols[:n] = _symbols(points, firsts)
    symbols = symbols.reshape(runs, RUN)
    columns = np.ascontiguousarray(symbols.T).astype(np.intp) * 8
    flat_next, flat_starts = NEXT.ravel(), STARTS.ravel()
    # A run that holds a character whose function is constant ends in one state, whatever it starts from.
    lane = np.zeros(runs, np.uint8)
    for column in columns:
        lane = flat_next[column + lane]
    after = np.repeat(lane[:, None], 8, 1)
    open_runs = np.flatnonzero(~CONSTANT[symbols].any(1))
    if len(open_runs):
        lanes = np.tile(np.arange(8, dtype=np.uint8), (len(open_runs), 1))
        for column in columns[:, open_runs]:
            lanes = flat_next[column[:, None] + lanes]
        after[open_runs] = lanes
    state, states = 0, np.zeros(runs, np.uint8)
    for i, row in enumerate(after.tolist()):
        states[i] = state
        state = row[state]
    marks = np.empty((RUN, runs), bool)
    for j, column in enumerate(columns):
        at = column + states
        marks[j] = flat_starts[at]
        states = flat_next[at]
    return np.flatnonzero(marks.T.ravel()[:n])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a ``.tiktoken`` rank file or a byte-level ``.json`` vocabulary."""
    with open(path, "rb") as f:
        if not path.endswith(".json"):
            return {base64.b64decode(t): int(i) for t, i in map(bytes.split, f)}
        vocabulary = json.load(f)
    # Byte-level vocabularies write byte b as a printable character: itself where printable, else 256 onwards.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"] for t in vocabulary["added_tokens"]}
    return {bytes(letter[c] for c in t): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}


class ByteBPE:
    """Encoder with a bounded cache of merged slices."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.bytes_of = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.bytes_of[i] = token
        self.length_of = np.array([len(t) for t in self.bytes_of], np.int64)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._index_pairs()
        self._forget()

    def _forget(self, room: int = 0) -> None:
        """Empty the cache: hashed slots of slice keys, and the ids of merged slices end to end."""
        self.slot_keys = np.zeros(1 << CACHE_BITS, np.uint64)
        self.slot_entry = np.zeros(1 << CACHE_BITS, np.int64)
        self.ids = np.zeros(1 << 20, np.int32)
        self.ends = np.zeros(max(1 << CACHE_BITS, room) + 1, np.int64)
        self.entries = 0

    def _index_pairs(self) -> None:
        """Open-addressing table from a pair of token ids to the id of their joined bytes."""
        ranks = self.ranks
        pairs = [(ranks[t[:k]], ranks[t[k:]], i) for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        left, right, joined = np.array(pairs, np.int64).T
        keys = left << 32 | right
        self.pair_keys = np.full(1 << 20, -1, np.int64)
        self.pair_ids = np.full(1 << 20, NONE, np.int32)
        rest, slots = np.arange(len(keys)), self._slots(keys)
        while len(rest):
            free = self.pair_keys[slots] < 0
            self.pair_keys[slots[free]] = keys[rest[free]]
            placed = self.pair_keys[slots] == keys[rest]
            self.pair_ids[slots[placed]] = joined[rest[placed]]
            rest, slots = rest[~placed], (slots[~placed] + 1) & (1 << 20) - 1

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each joined pair, or NONE; a negative id is padding and joins with nothing."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        held = self.pair_keys[slots]
        out = np.where((held == keys) & (left >= 0) & (right >= 0), self.pair_ids[slots], NONE)
        rest = np.flatnonzero((held != keys) & (held >= 0) & (left >= 0) & (right >= 0))
        slots = slots[rest]
        while len(rest):
            slots = (slots + 1) & (1 << 20) - 1
            held = self.pair_keys[slots]
            hit = held == keys[rest]
            out[rest[hit]] = self.pair_ids[slots[hit]]
            on = ~hit & (held >= 0)
            rest, slots = rest[on], slots[on]
        return out

    def merge_short(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many slices side by side: flat ids and their number per slice.

        Every round joins, in each slice, its leftmost pair of lowest id; a slice without such a pair is done.
        """
        width = int(sizes.max())
        column = np.arange(width)
        parts = np.where(column < sizes[:, None], self.byte_ids[data[np.minimum(starts[:, None] + column, len(data) - 1)]], -1).astype(np.int32)
        joins = np.full(parts.shape, NONE, np.int32)
        joins[:, :-1] = self._join(parts[:, :-1].ravel(), parts[:, 1:].ravel()).reshape(len(parts), width - 1)
        out, rows = np.full_like(parts, -1), np.arange(len(parts))
        while len(rows):
            at = joins.argmin(1)
            each = np.arange(len(rows))
            low = joins[each, at]
            going = low != NONE
            if not going.all():
                out[rows[~going], : parts.shape[1]] = parts[~going]
                rows, parts, joins, at, low = rows[going], parts[going], joins[going], at[going], low[going]
                each = each[: len(rows)]
                if not len(rows):
                    break
                used = int((parts >= 0).sum(1).max())
                parts, joins = parts[:, :used], joins[:, :used]
            wide = parts.shape[1]
            gone = column[:wide] == at[:, None] + 1
            parts = np.append(parts[~gone].reshape(len(rows), wide - 1), np.full((len(rows), 1), -1, np.int32), 1)
            joins = np.append(joins[~gone].reshape(len(rows), wide - 1), np.full((len(rows), 1), NONE, np.int32), 1)
            parts[each, at] = low
            joins[each, at] = self._join(low, parts[each, np.minimum(at + 1, wide - 1)])
            inner = np.flatnonzero(at)
            joins[inner, at[inner] - 1] = self._join(parts[inner, at[inner] - 1], low[inner])
        return out[out >= 0], (out >= 0).sum(1)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one slice of any length, with a heap of pairs and linked neighbours."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks, n = self.ranks, len(parts)
        left, right = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = [(r, i, 2) for i in range(n - 1) if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
        heapify(heap)
        while heap:
            _, i, size = heappop(heap)
            j = right[i]
            if not parts[i] or j < 0 or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i] += parts[j]
            parts[j], right[i] = b"", right[j]
            if right[i] >= 0:
                left[right[i]] = i
            for a in (left[i], i):
                if a >= 0 and right[a] >= 0 and (r := ranks.get(parts[a] + parts[right[a]])) is not None:
                    heappush(heap, (r, a, len(parts[a]) + len(parts[right[a]])))
        return [ranks[p] for p in parts if p]

    def _lookup(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Cache index of each slice, merging those not seen before."""
        if self.entries + len(keys) >= len(self.ends):
            self._forget(len(keys))
        slots = (keys >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        found = np.where(self.slot_keys[slots] == keys, self.slot_entry[slots], -1)
        new = np.flatnonzero(found < 0)
        if len(new):
            sizes = ends[new] - starts[new]
            new = new[np.argsort(sizes, kind="stable")]
            sizes = ends[new] - starts[new]
            first, short = self.entries, int(np.searchsorted(sizes, SHORT, "right"))
            parts = [self.merge_short(data, starts[new[a:b]], sizes[a:b]) for a, b in zip([*range(0, short, 8192)], [*range(8192, short, 8192), short]) if b > a]
            for k in new[short:]:
                ids = self.merge(data[starts[k] : ends[k]].tobytes())
                parts.append((np.array(ids, np.int32), np.array([len(ids)])))
            self.entries += len(new)
            found[new] = np.arange(first, self.entries)
            self.slot_keys[slots[new]], self.slot_entry[slots[new]] = keys[new], found[new]
            until = np.cumsum(np.concatenate([n for _, n in parts])) + self.ends[first]
            while until[-1] > len(self.ids):
                self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
            self.ids[self.ends[first] : until[-1]] = np.concatenate([ids for ids, _ in parts])
            self.ends[first + 1 : first + 1 + len(new)] = until
        return found

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (first row, token ids, token bounds per text, text bounds in bytes) for blocks of texts.

        Token lengths add up to the bytes of the texts, so the running sum of
        ``length_of[ids]`` gives each token's place in the block, whose bytes are in ``block``.
        """
        for row, _end, data, offsets in text_blocks(column, 1 << 20):
            self.block = data
            points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
            at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            firsts = np.searchsorted(at, offsets[:-1][offsets[:-1] < offsets[1:]])
            starts = at[slice_starts(points, firsts)]
            ends = np.append(starts[1:], len(data)) if len(starts) else starts
            keys, first, which = np.unique(span_hash(prefix_hash(data), starts, ends), return_index=True, return_inverse=True)
            slot = self._lookup(keys, data, starts[first], ends[first])[which]
            sizes = self.ends[slot + 1] - self.ends[slot]
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            ids = self.ids[np.repeat(self.ends[slot] - bounds[:-1], sizes) + np.arange(bounds[-1])]
            yield row, ids, bounds[np.searchsorted(starts, offsets)], offsets

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@functools.lru_cache(1)
def encoder(path: str) -> ByteBPE:
    """One encoder for each Python worker, reused by its tasks."""
    return ByteBPE(path)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` (array of int) and ``decoded`` (binary). A null or empty
    text has no tokens. Special tokens are never produced; their names in a text are ordinary text.
    """

    def encode(batches):
        bpe = encoder(ranks_path)
        for batch in batches:
            for row, ids, bounds, offsets in bpe.encode_column(batch["text"]):
                n = len(bounds) - 1
                decoded = [bpe.decode(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][row : row + n], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), pa.array(decoded, pa.binary())],
                    ["doc_id", "n_tokens", "token_ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, token_ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded bytes, for comparing whole corpora.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and ``decoded_sha256``.
    Nulls and empty texts are as in :func:`encode_documents`.
    """

    def digest(batches):
        bpe = encoder(ranks_path)
        decimal = [str(i) for i in range(len(bpe.bytes_of))]
        for batch in batches:
            for row, ids, bounds, _ in bpe.encode_column(batch["text"]):
                sums, decoded, all_ids = [], [], ids.tolist()
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = all_ids[a:b]
                    sums.append(hashlib.sha256(" ".join(map(decimal.__getitem__, own)).encode()).hexdigest())
                    decoded.append(hashlib.sha256(b"".join(map(bpe.bytes_of.__getitem__, own))).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][row : row + len(sums)], pa.array(np.diff(bounds)), pa.array(sums, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
