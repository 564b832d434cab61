import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_only_drop(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema, name
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert ids and ids <= {r.doc_id for r in docs.select("doc_id").collect()}
        docs = kept.checkpoint()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


@pytest.mark.parametrize("stage", [corpus_pipeline.exact_copies, corpus_pipeline.near_copies])
def test_one_row_of_each_text_stays_when_ids_repeat(spark, stage):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("kalo", "miren", "tasvu"))
    rows = [(1, one), (1, one), (2, two), (3, two), (2, three), (3, three), (None, one), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = stage(spark, docs, "").collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", one, two, three])


def test_extra_columns_return_unchanged(spark):
    """Columns named like those that the stages compute, in any case."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["score", "predicted", "probability", "selected", "Row", "k0", "measured", "Topic", "mix_0", "a.b", "tokens"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(f"{n}:"), "doc_id").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[n] == f"{n}:{r.doc_id}" for r in rows for n in names), name


def test_odd_rows_in_every_stage(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = [(None, None, None, None, None), (-1, "", None, "", 0), (-2, None, "en", "a", 0), (-2, None, "en", "a", 0), (-3, "kalo " * 50_000, "xx", None, 1)]
    docs = docs.limit(100).unionByName(spark.createDataFrame(odd, docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() > 0, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
