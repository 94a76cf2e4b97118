"""The pipeline's stages over made-up documents: each one's decisions hold in the next."""

from __future__ import annotations

import pytest

from standin.llm.staging import Staging

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, docs, tmp_path):
    root = f"file://{tmp_path}"
    spark.createDataFrame([(0, 1)], "doc_id long, toxic int").limit(0).write.parquet(f"{root}/labels.parquet")
    docs.write.parquet(f"{root}/documents.parquet")
    kept, sizes = spark.read.parquet(f"{root}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, root).write.parquet(f"{root}/{name.replace(' ', '_')}")
        columns, kept = kept.columns, spark.read.parquet(f"{root}/{name.replace(' ', '_')}")
        sizes.append(kept.select("doc_id").distinct().count())
        assert name == "packing" or kept.columns == columns
        if name == "n-gram join":
            texts = [r.text.lower().split() for r in kept.collect() if r.text and r.text.strip()]
            assert len({tuple(t) for t in texts}) == len(texts)
    # Without labels nothing is toxic; every document that is left gets packed.
    assert sizes[0] == docs.count() > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > 0


def python_steps_in_a_row(plan: str) -> int:
    """Most Python steps that one task runs at once: each holds a worker process of its own."""
    most, above = 0, [(-1, 0)]
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        while above[-1][0] >= len(line) - len(node):
            above.pop()
        n = 0 if node.startswith("Exchange") else above[-1][1] + node.startswith(("MapInArrow", "ArrowEvalPython"))
        above.append((len(line) - len(node), n))
        most = max(most, n)
    return most


def test_tasks_hold_one_python_worker(spark, docs, tmp_path, monkeypatch, capsys):
    """Workers stay on between tasks, so a single step that takes two doubles what all later ones hold."""
    plans = {}
    write = Staging.write

    def explained(staging, df, name):
        capsys.readouterr()
        df.explain()
        plans[name] = capsys.readouterr().out
        return write(staging, df, name)

    monkeypatch.setattr(Staging, "write", explained)
    docs.write.parquet(f"file://{tmp_path}/documents")
    kept = spark.read.parquet(f"file://{tmp_path}/documents")
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.remove_near_duplicates, corpus_pipeline.remove_repeated_strings):
        explained(Staging(spark, "test"), stage(spark, kept, ""), stage.__name__)
    assert {name: n for name, plan in plans.items() if (n := python_steps_in_a_row(plan)) > 1} == {}
    assert python_steps_in_a_row(plans["remove_repeated_lines"]) == 1
