"""Pack documents into training sequences of several context sizes without padding."""

from __future__ import annotations

import itertools
import json
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from standin.llm.byte_bpe import ByteBPE, encoder

COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tier long, step long"


class Packer:
    """Packs the documents of one task.

    A document first fills whole windows of the longest size. What is left goes to
    the tier of the smallest window that holds it. Tiers are packed from the longest
    down; the gap behind a piece is filled with pieces of shorter tiers, the longest
    that fit first, and the last one is cut to size.
    """

    def __init__(self, longest: int, step_tokens: int):
        self.longest, self.step_tokens = longest, step_tokens
        self.tiers: list[deque] = [deque() for _ in range(longest.bit_length())]
        self.waiting: list[tuple[int, int, int]] = []
        self.sequences = self.packed = 0

    def _put(self, piece: tuple[int, int, int]) -> None:
        self.tiers[(piece[2] - 1).bit_length()].append(piece)

    def _sequence(self, pieces: list[tuple[int, int, int]]) -> list[tuple[int, ...]]:
        size, offset, out = sum(p[2] for p in pieces), 0, []
        for doc, start, length in pieces:
            out.append((doc, start, length, self.sequences, offset, size, self.packed // self.step_tokens))
            offset += length
        self.sequences += 1
        self.packed += size
        return out

    def add(self, doc: int, tokens: int) -> list[tuple[int, ...]]:
        """Take in a document; returns the pieces of sequences that it completes alone."""
        out, start = [], 0
        while tokens - start >= self.longest:
            out += self._sequence([(doc, start, self.longest)])
            start += self.longest
        if tokens > start:
            self._put((doc, start, tokens - start))
        return out

    def pack(self, last: bool) -> list[tuple[int, ...]]:
        """Close every sequence that can be filled. At the last call the rest is closed at powers of two; before, it waits."""
        out = []
        for level in range(len(self.tiers) - 1, -1, -1):
            while self.tiers[level]:
                pieces = [self.tiers[level].popleft()]
                gap = (1 << level) - pieces[0][2]
                while gap:
                    fits = min(gap.bit_length(), level)
                    near = next((k for k in (*range(fits, -1, -1), *range(fits + 1, level + 1)) if self.tiers[k]), None)
                    if near is None:
                        break
                    doc, start, length = self.tiers[near].popleft()
                    pieces.append((doc, start, min(length, gap)))
                    if length > gap:
                        self._put((doc, start + gap, length - gap))
                    gap -= pieces[-1][2]
                if gap and not last:
                    self.waiting = pieces
                elif gap:
                    # Nothing is left: cut what there is into windows of powers of two.
                    out += self._split(pieces)
                else:
                    out += self._sequence(pieces)
        return out

    def carry(self) -> np.ndarray:
        """Hand the waiting pieces on to the next call of ``pack``, with their documents numbered anew from 0; returns them with the old numbers."""
        waiting, self.waiting = self.waiting, []
        for i, (_, start, length) in enumerate(waiting):
            self._put((i, start, length))
        return np.array(waiting, np.int64).reshape(-1, 3)

    def _split(self, pieces: list[tuple[int, int, int]]) -> list[tuple[int, ...]]:
        out, rest = [], deque(pieces)
        while rest:
            room = 1 << (sum(p[2] for p in rest).bit_length() - 1)
            own = []
            while room:
                doc, start, length = rest.popleft()
                own.append((doc, start, min(length, room)))
                if length > room:
                    rest.appendleft((doc, start + room, length - room))
                room -= own[-1][2]
            out += self._sequence(own)
        return out


def special_tokens(vocabulary_path: str) -> dict[str, int]:
    """Strings that a ``.json`` vocabulary always takes as one token, and their ids."""
    if not vocabulary_path.endswith(".json"):
        return {}
    with open(vocabulary_path, "rb") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


def encoded(bpe: ByteBPE, texts: pa.Array, special: dict[str, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, ids, bounds of the texts' ids) for runs of whole texts. A special string is one token, and what surrounds it is encoded by itself."""
    marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
    holds = pc.match_substring_regex(texts, marks.pattern).fill_null(False).to_numpy(zero_copy_only=False) if special else np.zeros(len(texts), bool)
    first = 0
    for row in [*np.flatnonzero(holds).tolist(), len(texts)]:
        for at, ids, bounds, _ in bpe.encode_column(texts.slice(first, row - first)):
            yield first + at, ids, bounds
        if row < len(texts):
            pieces = marks.split(texts[row].as_py())
            found = []
            for at, ids, bounds, _ in bpe.encode_column(pa.array(pieces[::2])):
                own = [special[m] for m in pieces[1::2][at : at + len(bounds) - 1]]
                found.append(np.insert(ids, bounds[1 : len(own) + 1], own))
            ids = np.concatenate(found)
            yield row, ids, np.array([0, len(ids)])
        first = row + 1


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int = 1, longest: int = 2048, step_tokens: int = 1 << 17) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and pack the tokens into windows.

    Every window is filled to a power of two of at most ``longest`` tokens, so none
    needs padding. Each task packs its own documents, block by block, and numbers its
    windows apart from those of other tasks; a task that is run again gives the same
    rows. What doesn't fill a window waits for the task's next block. Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the window, ``tier`` (the window's size) and
    ``step`` (windows of one step hold the same number of tokens, give or take one window). A null
    or empty text is one piece holding ``end_id`` alone.
    """
    if longest & (longest - 1):
        raise ValueError("the longest window must be a power of two")

    def pack(batches):
        bpe, special = encoder(vocabulary_path), special_tokens(vocabulary_path)
        task = TaskContext.get().partitionId() << 36
        packer = Packer(longest, step_tokens)
        blocks = ((batch["doc_id"], *block) for batch in batches for block in encoded(bpe, batch["text"], special))
        # Token ids at hand, and per document its id, its number of tokens and where its first token is or would be.
        ids, names, sizes, first = np.zeros(0, "<u4"), None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in itertools.chain(blocks, [None]):
            pieces = []
            if block is not None:
                column, row, new, bounds = block
                n = len(bounds) - 1
                new = np.insert(new, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(n + 1)
                for i, size in enumerate(np.diff(bounds).tolist(), len(sizes)):
                    pieces += packer.add(i, size)
                own = column.slice(row, n)
                names = own if names is None else pa.concat_arrays([names, own])
                sizes, first = np.concatenate((sizes, np.diff(bounds))), np.concatenate((first, len(ids) + bounds[:-1]))
                ids = np.concatenate((ids, new))
            pieces += packer.pack(last=block is None)
            if pieces:
                doc, start, length, sequence, offset, tier, step = np.array(pieces, np.int64).T
                raw, at = memoryview(ids.tobytes()), (first[doc] + start) * 4
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(doc)), *map(pa.array, (start, length, np.array(crc, np.int64), sizes[doc], task + sequence, offset, tier, task + step))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step"],
                )
            if block is not None:
                doc, start, length = packer.carry().T
                at = first[doc] + start
                ids = np.concatenate([ids[:0], *(ids[a:b] for a, b in zip(at.tolist(), (at + length).tolist()))])
                names, sizes, first = names.take(pa.array(doc)), sizes[doc], np.cumsum(length) - length - start

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, {COLUMNS}")
