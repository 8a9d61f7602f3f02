"""Prepare a text corpus for training, from raw documents to encoded ones.

``STAGES`` lists the steps in order.  Each takes the session, the documents the
step before it kept, and the data folder, and returns a DataFrame that is
written as Parquet and read again as the next step's documents.  All return the
columns of ``documents``; the last adds ``piece_ids``, their number and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.exact_dedup import drop_copies
from panelcast.llm.mixing import mix
from panelcast.llm.near_dedup import drop_near_duplicates
from panelcast.llm.pieces import encoded_corpus
from panelcast.llm.quality import keep_good, quality_weights
from panelcast.session import new_work_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return keep_good(docs, quality_weights(spark, data_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text of the mixture, with digests to check them by."""
    return encoded_corpus(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
