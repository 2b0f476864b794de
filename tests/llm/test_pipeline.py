"""Tests for the pipeline stages on a synthetic corpus with known toxic, duplicate and contaminated documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from corpus_pipeline import STAGES, run, run_in_work_dir
from roadbook.sources.tables import table_path
from tests.helpers import assert_same_rows, collect_dicts
from tests.llm.samples import prose, rant, table

BENCHMARK_ITEM = prose(5000, 25)
CLEAN_DOCS = [
    (n, prose(n, 400), "en", "hot" if n % 3 else "rare") for n in range(120)
] + [(120, None, None, "hot")]
TOXIC_DOCS = [(n, rant(n, 80), "en", "hot") for n in range(200, 240)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (300, CLEAN_DOCS[1][1].upper(), None, None),
    (None, "", "en", "rare"),
]
CONTAMINATED_DOCS = [(400, f"{prose(400, 50)} {BENCHMARK_ITEM}", "en", "rare")]


def write_corpus_tables(spark, folder, docs):
    labels = [(doc[0], None, int(doc in TOXIC_DOCS)) for doc in docs[::2]]
    for name, rows in {
        "documents": docs,
        "labels": labels,
        "benchmark": [(1, BENCHMARK_ITEM)],
    }.items():
        table(spark, name, rows).write.parquet(table_path(str(folder), name))
    return str(folder)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    data_dir = write_corpus_tables(
        spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    stage_dfs = [spark.read.parquet(table_path(data_dir, "documents"))]
    for name, stage in STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))

    for stage_df, expected in zip(
        stage_dfs[1:],
        (
            CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        ),
    ):
        assert_same_rows(stage_df, table(spark, "documents", expected))
    mixed_rows = collect_dicts(stage_dfs[4].where("text IS NOT NULL"))
    assert Counter(row["source"] for row in mixed_rows) == {
        "rare": 40,
        "hot": pytest.approx(56, abs=1),
    }
    assert len({row["doc_id"] for row in mixed_rows}) == len(mixed_rows)
    assert all(stage_df.dtypes == stage_dfs[0].dtypes for stage_df in stage_dfs[:5])
    assert_same_rows(stage_dfs[5].drop("shard", "slot"), stage_dfs[4])


def test_handles_empty_corpus(spark, tmp_path):
    shards_df = run(spark, write_corpus_tables(spark, tmp_path, []))
    assert shards_df.isEmpty() and shards_df.columns[-2:] == ["shard", "slot"]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus_tables(spark, tmp_path, CLEAN_DOCS)
    work_dir = str(tmp_path / "work")
    stage_calls = []

    def keep_rare_source(spark, docs_df, data_dir):
        stage_calls.append("first")
        return docs_df.where("source = 'rare'")

    def fail_once(spark, docs_df, data_dir):
        stage_calls.append("second")
        return (
            docs_df.withColumn("text", raise_error("stopped").cast("string"))
            if len(stage_calls) == 2
            else docs_df
        )

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [("first", keep_rare_source), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="stopped"):
        run_in_work_dir(spark, data_dir, work_dir)
    assert_same_rows(
        run_in_work_dir(spark, data_dir, work_dir),
        table(spark, "documents", CLEAN_DOCS[:120:3]),
    )
    assert stage_calls == ["first", "second", "second"]
