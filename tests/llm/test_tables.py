"""Intermediate tables take no more disk than their readers need."""

from __future__ import annotations

import glob

import corpus_pipeline
from tidemark.llm.tables import Scratch


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    with Scratch(spark, "counts") as scratch:
        counts = scratch.write(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count())
        assert not shuffle_files(spark) - before
        assert counts.selectExpr("sum(count)").first()[0] == 1000


def test_a_stage_of_the_pipeline_goes_when_the_next_is_written(spark, tmp_path, monkeypatch):
    spark.range(50).write.parquet(f"{tmp_path}/documents.parquet")
    read = []

    def stage(spark, docs, sf_dir):
        read.append(docs.inputFiles()[0].removeprefix("file://"))
        return docs.where("id > 1")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("one", stage), ("two", stage), ("three", stage)])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 48
    assert [bool(glob.glob(path)) for path in read] == [True, False, False]
