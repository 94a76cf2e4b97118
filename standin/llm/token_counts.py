"""Token counts per section, from one encoding of each whole document.

Encoding sections separately would change the tokens at their edges. Here the
whole text is encoded once, the tokens' byte spans are matched with the spans
of its sections, and a token that crosses an edge is given away by a stated rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from standin.llm.byte_bpe import encoder


def line_sections(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and start byte of each line of a block of texts; a line holds the newline that ends it."""
    lines = np.flatnonzero(data == 10) + 1
    lines = lines[~np.isin(lines, offsets)]
    text = np.concatenate((np.arange(len(offsets) - 1), np.searchsorted(offsets, lines, "right") - 1))
    start = np.concatenate((offsets[:-1], lines))
    order = np.lexsort((start, text))
    return text[order], start[order]


def section_token_counts(docs: DataFrame, ranks_path: str, crossing: str = "first") -> DataFrame:
    """Count the tokens of every line of every whole text.

    A token counts for the section that holds its first byte, or with
    ``crossing="last"`` its last byte, so the counts of a document add up to its
    tokens. Returns ``doc_id``, ``section`` (from 0), ``start`` and ``length`` in
    UTF-8 bytes, and ``n_tokens``. A null or empty text has one empty section.
    """
    if crossing not in ("first", "last"):
        raise ValueError(f"crossing must be 'first' or 'last', not {crossing!r}")

    def count(batches):
        bpe = encoder(ranks_path)
        for batch in batches:
            for row, ids, _, offsets in bpe.encode_column(batch["text"]):
                text, start = line_sections(bpe.block, offsets)
                ends = np.cumsum(bpe.length_of[ids])
                held = ends - 1 if crossing == "last" else ends - bpe.length_of[ids]
                counts = np.bincount(np.searchsorted(start, held, "right") - 1, minlength=len(start))
                first = np.searchsorted(text, text)
                until = np.append(start[1:], offsets[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row + text)), *map(pa.array, (np.arange(len(text)) - first, start - offsets[text], until - start, counts))],
                    ["doc_id", "section", "start", "length", "n_tokens"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, section long, start long, length long, n_tokens long")
