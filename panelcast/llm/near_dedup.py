"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every whole text becomes a set of hashed word shingles and a MinHash
   signature.  Documents with equal sets are joined under the smallest id, so
   a large group of copies costs one document from here on.
2. Bands of the signature are candidate keys.  Each member of a band links to
   the band's smallest id; the connected clusters of these links hold all
   candidate pairs, without listing pairs.
3. Within a cluster, signatures are compared batch by batch.  A pair is given
   up as soon as the posterior probability that it is similar enough falls
   below ``MISS``.  Survivors are verified on the full shingle sets, the most
   similar first; pairs that are already connected need no check.
4. Connected components of the verified links are the result.

A cluster of more than ``BLOCK`` documents is compared in pairs of blocks,
each in a task of its own, so memory stays bounded and no pair is left out.

Defined results: words are split at ASCII white space and lower-cased in A-Z.
A text with fewer words than a shingle is one shingle.  A null text or one
without words has an empty set and is linked with nothing.  Ids are unique; of
rows that repeat an id all are kept or none.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, map_runs, whole_text
from panelcast.llm.components import components
from panelcast.session import cut_lineage

WORDS = 5
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
#: Signature values compared between two looks at the posterior.
BATCH = 32
#: Accepted probability of giving up a pair that is similar enough.
MISS = 1e-9
#: Documents compared in one task.
BLOCK = 2_048
KNOWN_WORDS = 400_000

_seeds = np.random.default_rng(20240229)
FACTORS = _seeds.integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
SHIFTS = _seeds.integers(0, 2**63, HASHES, dtype=np.uint64)
PLACES = _seeds.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hash of each word; remembers the frequent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of the text's word shingles."""
    words = np.array([hashes[w] for w in text.encode().lower().split()], np.uint64)
    if not len(words):
        return words
    length = min(WORDS, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        mixed += words[i : len(words) - length + 1 + i] * PLACES[i]
    mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * np.uint64(0x9E3779B97F4A7C15))


def signature(items: np.ndarray) -> np.ndarray:
    """MinHash values of a set that is not empty."""
    least = np.full(HASHES, 2**64 - 1, np.uint64)
    for start in range(0, len(items), 2_048):
        np.minimum(least, (items[start : start + 2_048, None] * FACTORS + SHIFTS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def needed_matches(percent: int) -> list[int]:
    """After each batch, the fewest equal values with which a pair goes on.

    With a uniform prior the posterior probability that the similarity is at
    least t, after m of n equal values, is P(Binomial(n + 1, t) <= m).
    """
    needed, t = [], percent / 100
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < MISS:
            m += 1
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        needed.append(m)
    return needed


def candidates(signatures: np.ndarray, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that survive the comparison of their signatures, the most similar first."""
    lefts, rights, matches = [], [], []
    for i in range(len(signatures) - 1):
        others = np.arange(i + 1, len(signatures))
        equal = np.zeros(len(others), np.int64)
        for batch, least in enumerate(needed):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            equal = equal + (signatures[others, part] == signatures[i, part]).sum(axis=1)
            going = equal >= least
            others, equal = others[going], equal[going]
        lefts.append(np.full(len(others), i))
        rights.append(others)
        matches.append(equal)
    order = np.argsort(-np.concatenate(matches), kind="stable")
    return np.concatenate(lefts)[order], np.concatenate(rights)[order]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent``."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
    common = int((a[at] == b).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def verified_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Verified pairs that connect all sets that verified pairs can connect."""
    if len(sets) < 2:
        return []
    parent, links = list(range(len(sets))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in zip(*map(np.ndarray.tolist, candidates(np.stack([signature(s) for s in sets]), needed_matches(percent))), strict=True):
        a, b = root(i), root(j)
        if a != b and similar(sets[i], sets[j], percent):
            parent[b] = a
            links.append((i, j))
    return links


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit hash of the set and its MinHash signature."""

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column("text"):
                items = shingles(text.as_py(), hashes)
                sizes.append(len(items))
                digests.append(xxhash.xxh3_128_digest(items.tobytes()))
                signatures.append(signature(items).tobytes() if len(items) else None)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "signature"])

    return map_batches(docs, run, "doc_id bigint, n_shingles bigint, digest binary, signature binary")


def candidate_clusters(signed: DataFrame) -> DataFrame:
    """``node, component``: documents connected through equal signature bands."""
    width = 4 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)])
    keyed = signed.select("doc_id", F.explode(bands).alias("band"))
    shared = keyed.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return components(keyed.join(shared, "band").where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def links_in_clusters(docs: DataFrame, clusters: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """Verified links ``a, b`` between the documents of each cluster."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = (
        clusters.join(sizes, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select(F.col("node").alias("doc_id"), "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def run(table, starts):
        ids, texts = table.column("doc_id").to_numpy(), table.column("text")
        hashes, a, b = WordHashes(), [], []
        for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
            sets = [shingles(texts[i].as_py(), hashes) for i in range(start, end)]
            for i, j in verified_links(sets, percent):
                a.append(ids[start + i])
                b.append(ids[start + j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return map_runs(docs.join(dealt, "doc_id"), ["component", "low", "high"], ["doc_id"], run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` hundredths are linked.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), whole_text(text_col).alias("text"))
    sets = cut_lineage(shingle_sets(texts))
    # Documents with equal sets stand behind the smallest id.
    firsts = sets.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature"))
    clusters = candidate_clusters(firsts.select(F.col("first").alias("doc_id"), "signature"))
    linked = components(links_in_clusters(texts, clusters, percent, block))
    component = F.coalesce("component", "first", "doc_id")
    return (
        sets.select("doc_id", "n_shingles", "digest")
        .join(firsts.select("digest", "n_shingles", "first"), ["digest", "n_shingles"], "left")
        .join(linked.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents with one of each group of near-duplicates, the one with the smallest id."""
    return docs.join(near_duplicates(docs, percent).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose similarity is 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
