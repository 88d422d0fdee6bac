"""The stages of the corpus pipeline on small and empty tables."""

from __future__ import annotations

import pytest
from samples import ODD_TEXTS, prose, table

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies and odd rows, all of them like the trusted ones."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, prose(k, 300, 500)) for k in range(30)]
    rows += [(100 + k, text) for k, text in rows[:10]] + [(200 + k, text) for k, text in enumerate(ODD_TEXTS)]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(0, 30, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_hands_documents_to_the_next(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert sorted(r.doc_id for r in docs.collect()) == list(range(30))


def test_the_whole_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(range(30))
    assert all(r.offset + r.length <= 1024 for r in packed)


def test_stages_accept_an_empty_table(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).collect() == [], name
