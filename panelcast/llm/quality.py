"""Quality classifier: logistic regression over hashed word n-grams.

Words and pairs of neighbouring words are hashed into a fixed number of
weights.  The weights are trained with follow-the-regularised-leader updates,
one labelled document at a time, on a bounded sample: the ``sample_rows``
labelled rows with the smallest hash of their id.  Every whole text is then
scored as a sparse dot product in Arrow batches; only the weights (one
megabyte) travel with the tasks.

Defined results: a null text counts as empty, and an empty text gets the score
of a document about which nothing is known.  Rows without a label don't train.
With labels of one kind only, or none, the score follows what labels there are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from panelcast.llm.batches import add_column, free_name, map_batches, whole_text

WEIGHTS = 2**18
#: Labelled rows that train the weights, and passes over them.
SAMPLE_ROWS, PASSES = 12_000, 6
KNOWN_WORDS = 500_000


class WordHashes(dict):
    """Hash of each word; remembers the frequent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word)
        return value


def ngram_slots(text: str, hashes: WordHashes) -> np.ndarray:
    """The weight slot of every word and every pair of neighbouring words.

    All pairs of a word and itself share one slot, whatever the word.
    """
    words = np.array([hashes[w] for w in text.encode().split()], np.uint64)
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    pairs = (mixed[:-1] ^ (words[1:] + np.uint64(0x7F4A7C15))) * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs[words[1:] == words[:-1]] = 0
    return (np.concatenate([mixed, pairs]) >> np.uint64(46)).astype(np.int32)


class FollowTheLeader:
    """Follow-the-regularised-leader updates with a learning rate per weight."""

    def __init__(self, size: int, rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.0, l2: float = 1e-3):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        n = self.n[at]
        step = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.rate
        self.z[at] += gradient - step * w
        self.n[at] = n + gradient**2


def train(samples: list[tuple[np.ndarray, float]], passes: int = PASSES, seed: int = 0) -> np.ndarray:
    """Weights, the bias last, from (slots, label) pairs."""
    model, order = FollowTheLeader(WEIGHTS), np.random.default_rng(seed)
    rows = []
    for slots, label in samples:
        at, counts = np.unique(slots, return_counts=True)
        rows.append((np.append(at, WEIGHTS), np.append(counts / np.sqrt(max(len(slots), 1)), 1.0), label))
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            model.learn(*rows[i])
    return model.weights().astype(np.float32)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label", id_col: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Train on a bounded sample of the labelled rows, in one task."""
    sample = (
        labelled.where(F.col(label_col).isNotNull())
        .select(F.xxhash64(id_col).alias("order"), whole_text(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
        .orderBy("order", "text", "label")
        .limit(sample_rows)
    )

    def run(batches):
        hashes, samples = WordHashes(), []
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label"), strict=True):
                samples.append((ngram_slots(text.as_py(), hashes), label.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array([train(samples).tobytes()], pa.binary())], names=["weights"])

    model = map_batches(sample.coalesce(1), run, StructType([StructField("weights", BinaryType())])).first()
    # A table without files has no task that could train.
    return np.frombuffer(bytes(model.weights), np.float32) if model else np.zeros(WEIGHTS + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's probability of the label 1."""

    def make():
        hashes = WordHashes()

        def run(batch):
            sums = []
            for text in batch.column(text_col):
                slots = ngram_slots(text.as_py() or "", hashes)
                sums.append(weights[slots].sum(dtype=np.float64) / np.sqrt(max(len(slots), 1)) + weights[-1])
            return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -35, 35))), pa.float64())

        return run

    return add_column(docs, score_col, DoubleType(), make)


def held_out(doc_id) -> F.Column:
    """Whether labels of a document are kept for measuring, never for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_weights(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Weights trained on the documents whose quality is labelled and not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    chosen = (
        labels.where("label IS NOT NULL").where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_ROWS)
    )
    return fit(docs.join(F.broadcast(chosen), "doc_id"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score(docs, quality_weights(spark, data_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, weights: np.ndarray, at_least: float = 0.5) -> DataFrame:
    """The documents that the classifier doesn't reject, with the columns they came with."""
    quality = free_name(docs, "score")
    return score(docs, weights, score_col=quality).where(F.col(quality) >= at_least).drop(quality)
