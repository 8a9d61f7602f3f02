"""Exact deduplication of texts that are equal up to white space.

Rows are grouped by a 128-bit content hash together with the normalised text
itself, so that Spark compares the bytes of every text inside a hash group and
two different texts never merge, even if their hashes collide.  Copies combine
before the shuffle; a text that makes up a large share of all rows therefore
reaches the grouping task once per input partition.

Defined results: a null text counts as empty, and empty texts are copies of
each other.  Rows that share both id and text are kept or dropped together, and
``drop_copies`` leaves out rows without an id.
Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import whole_text

#: Runs of white space other than a single space; replacing these by one space normalises every run.
SPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, SPACE_RUNS, " ")


def _hashed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    body = normalised(whole_text(text_col)).alias("_body")
    return docs.select(F.col(f"`{id_col}`").alias(id_col), body).withColumn("_hash", F.unhex(F.md5("_body")))


def _groups(texts: DataFrame, id_col: str) -> DataFrame:
    """Groups of equal texts; rows with one hash are told apart by their bytes."""
    return texts.groupBy("_hash", "_body").agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among equal texts and ``text_sha256`` the
    digest of the normalised text.
    """
    texts = _hashed(docs, id_col, text_col)
    groups = _groups(texts, id_col)
    return texts.join(groups, ["_hash", "_body"]).select(
        id_col,
        "keep_id",
        "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.sha2("_body", 256).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without copies: of equal texts the row with the smallest id stays."""
    kept = _groups(_hashed(docs, id_col, text_col), id_col).select(F.col("keep_id").alias(id_col))
    return docs.join(kept, id_col, "left_semi")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy group of every document."""
    return copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


EXACT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY body) AS kept,
       sha256(body) AS text_sha256
FROM t
"""
