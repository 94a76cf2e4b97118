"""Remove passages of three or more lines that an earlier document already holds."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from standin.llm.staging import Staging
from standin.llm.textops import PLACE, SPACE, mix, prefix_hash, span_hash, text_blocks

WINDOW = 3


def _windows(batches):
    """Hash of every run of three consecutive lines, but for runs of blank lines."""
    for batch in batches:
        for row, _end, data, offsets in text_blocks(batch["text"]):
            cuts = np.flatnonzero(data == 10)
            text = np.concatenate((np.arange(len(offsets) - 1), np.searchsorted(offsets, cuts, "right") - 1))
            start = np.concatenate((offsets[:-1], cuts + 1))
            order = np.lexsort((start, text))
            text, start = text[order], start[order]
            # A line runs to the newline before the next line, or to the end of its text.
            last = np.append(text[1:] != text[:-1], True)
            end = np.where(last, offsets[text + 1], np.append(start[1:], 0) - 1)
            line = span_hash(prefix_hash(data), start, end)
            words = np.concatenate(([0], np.cumsum(~SPACE[data])))
            n = max(0, len(line) - WINDOW + 1)
            run = mix(sum((line[k : k + n] * PLACE[k] for k in range(WINDOW)), np.zeros(n, np.uint64)))
            ok = np.flatnonzero((text[:n] == text[WINDOW - 1 :][:n]) & (words[end[WINDOW - 1 :][:n]] > words[start[:n]]))
            number = np.arange(len(text)) - np.searchsorted(text, text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(run[ok].view(np.int64)), batch["doc_id"].take(pa.array(row + text[ok])), pa.array(number[ok])], ["run", "doc_id", "line"]
            )


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, lines: pd.Series) -> pd.Series:
    """Texts without the lines of these numbers; null where there are none to cut."""
    out = []
    for text, numbers in zip(texts, lines):
        if text is not None:
            every = text.split("\n")
            kept = np.ones(len(every), bool)
            kept[numbers] = False
            text = "\n".join(itertools.compress(every, kept))
        out.append(text)
    return pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Cut every run of three lines that also stands earlier, in order of ``doc_id`` and line.

    Overlapping runs are merged, so a longer repeated passage goes as a whole. Each
    distinct line keeps at least its first occurrence. Lines are compared as they
    are; runs of blank lines don't count as repeats. Returns the columns of ``docs``
    with ``text`` shortened, plus ``n_lines_removed`` (it replaces a column of that
    name). Texts of fewer than three lines, nulls and rows without ``doc_id`` stay
    as they are; rows that share a ``doc_id`` count as one document.
    """
    staging = Staging(docs.sparkSession, "line-dedup")
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.filter("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    runs = staging.write(runs.mapInArrow(_windows, f"run long, doc_id {kind}, line long"), "runs")
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = runs.join(first, "run").filter(F.struct("doc_id", "line") != F.col("first"))
    covered = later.select(F.col("doc_id").alias("_id"), F.explode(F.sequence("line", F.col("line") + WINDOW - 1)).alias("_line"))
    covered = covered.groupBy("_id").agg(F.collect_set("_line").alias("_lines"))
    # The row travels as one value, so no name of its columns can clash.
    own = docs.drop("n_lines_removed").select(F.struct("*").alias("_row"))
    joined = own.join(covered, F.col("_row.doc_id") == F.col("_id"), "left")
    cut = F.col("_lines").isNotNull()
    # So marked, a caller's filter on the text doesn't cut each text a second time, in a further Python worker.
    without_lines = _without_lines.asNondeterministic()
    joined = joined.withColumn("_cut", without_lines(F.when(cut, F.col("_row.text")), F.col("_lines")))
    text = F.when(cut, F.col("_cut")).otherwise(F.col("_row.text"))
    columns = [text.alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != "n_lines_removed"]
    return joined.select(*columns, F.when(cut, F.size("_lines")).otherwise(0).cast("long").alias("n_lines_removed"))
