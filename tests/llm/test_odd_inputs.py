"""Whole jobs on tables without rows or files, and on columns whose names clash."""

import os

import pytest
from pyspark.sql import functions as F

from panelcast.llm import chat, exact_dedup, lm_scoring, mixing, near_dedup, pieces, quality, repeated_windows, repeats, sharding, vector_search

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars int",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn int, role string, text string",
}
JOBS = [
    vector_search.nearest_embeddings,
    pieces.encoded_documents,
    repeats.documents_without_repeats,
    exact_dedup.exact_copies,
    sharding.document_shards,
    lm_scoring.scored_by_language_model,
    chat.chat_turns,
    mixing.source_mixture,
    quality.scored_documents,
    near_dedup.near_duplicate_groups,
    repeated_windows.documents_without_repeated_windows,
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    """A data folder whose tables have no rows."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_without_documents(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_pipeline_without_documents(spark, empty):
    import corpus_pipeline

    assert corpus_pipeline.run(spark, empty).count() == 0


def test_columns_that_clash(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit("s").alias("source"))
    docs = docs.withColumns({name: F.lit(7) for name in ("score", "_score", "_own_score", "copies", "_copies", "_copy", "Copy")})
    weights = quality.fit(docs.withColumn("label", F.lit(1)))
    for result in (quality.keep_good(docs, weights, 0.0), mixing.mix(docs)):
        assert result.columns == docs.columns
        assert set(map(tuple, result.collect())) == set(map(tuple, docs.collect()))


def test_repeats_of_a_document_without_id(spark):
    text = "a passage of more than a hundred bytes, made up for this test and long enough to count as a repeat of another text"
    docs = spark.createDataFrame([(None, text), (3, text)], "doc_id bigint, text string")
    assert {r.doc_id: bytes(r.kept).decode() for r in repeats.repeated_passages(docs).collect()} == {None: text, 3: ""}
