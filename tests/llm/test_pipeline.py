"""A pipeline that failed goes on from its last finished stage."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_finished_stages_are_not_run_again(spark, tmp_path, monkeypatch):
    spark.range(6).withColumnRenamed("id", "doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    ran = []

    def stage(name, fails=False):
        def apply(spark, docs, folder):
            ran.append(name)
            if fails:
                raise RuntimeError(name)
            return docs.where("doc_id > 0").selectExpr("doc_id - 1 AS doc_id")
        return name, apply

    work = str(tmp_path / "work")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), work)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second")])
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path), work).collect()) == [0, 1, 2, 3]
    assert ran == ["first", "second", "second"]
    corpus_pipeline.run(spark, str(tmp_path))
    assert ran[3:] == ["first", "second"]
