"""Remove repeated passages, word by word: every window of 13 words that an earlier document has.

1. Each window of consecutive words gets a Rabin-Karp hash.  Windows are
   combined in slices of some million: of equal ones only that of the smallest
   document goes on, the others are already known to repeat it.  So a passage
   that a third of all documents share makes one row for each slice.
2. Hashes are dealt to ranges, in arrays, and counted there.  Where several
   documents have a hash, all but the smallest id hear of it.  Answers travel in
   arrays too, one for each bucket of documents, and meet the texts there.
3. Each text finds its repeated windows again and merges them into the longest
   runs of words to remove.

Words are separated by ASCII white space and compared unchanged.  Windows are
judged on the input, not on what is left.  Two different windows count as equal
only if both their 64-bit hash and their range, taken from a second hash, agree.
Ranges grow with the data, which keeps that chance below one window in 100 TB.

Defined results: a null or empty text has no words, and a text shorter than a
window keeps all of its words.  A null id counts as smaller than all others.
Rows that repeat an id never remove each other's words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, map_runs, whole_text
from panelcast.llm.near_dedup import WordHashes
from panelcast.llm.repeats import NO_ID

LENGTH = 13
#: Windows combined before they are sent, and windows counted at a time.
SLICE, RANGE = 2_000_000, 1_000_000
BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)

RUNS = pa.list_(pa.struct([("text", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))
SENT = "range bigint, doc_ids array<bigint>, hashes array<bigint>, runs array<struct<text: bigint, start: bigint, end: bigint>>"
HEARD = "bucket bigint, doc_ids array<bigint>, hashes array<bigint>, runs array<struct<text: bigint, start: bigint, end: bigint>>"


def word_hashes(text: str, known: WordHashes) -> np.ndarray:
    return np.array([known[w] for w in text.encode().split()], np.uint64)


def window_hashes(words: np.ndarray, base: np.uint64) -> np.ndarray:
    """The polynomial in ``base`` of every ``LENGTH`` consecutive words."""
    hashes = np.zeros(max(len(words) - LENGTH + 1, 0), np.uint64)
    for i in range(LENGTH):
        hashes = hashes * base + words[i : i + len(hashes)]
    return hashes ^ hashes >> np.uint64(32)


def covered_runs(repeated: np.ndarray) -> list[tuple[int, int]]:
    """The longest runs of words, ``(start, end)``, that the marked windows cover."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return []
    first = np.concatenate([[True], np.diff(at) > LENGTH])
    return list(zip(at[first].tolist(), (at[np.append(first[1:], True)] + LENGTH).tolist(), strict=True))


def sent_windows(docs: list[tuple[int, int, np.ndarray]], ranges: int) -> Iterator[pa.RecordBatch]:
    """The distinct windows of some documents ``(id, text hash, word hashes)``, one row for each range.

    Windows that a smaller document of the same slice has go along as finished runs.
    """
    docs = sorted(docs, key=lambda doc: doc[0])
    ids = np.array([doc[0] for doc in docs], np.int64)
    hashes = [window_hashes(words, BASES[0]) for _, _, words in docs]
    edges = np.cumsum([0, *map(len, hashes)])
    hashes = np.concatenate(hashes)
    owner = np.repeat(ids, np.diff(edges))
    order = np.argsort(hashes, kind="stable")
    new = np.concatenate([[True], np.diff(hashes[order]) != 0])
    leader = owner[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[owner[order] != leader]] = True

    chosen = np.sort(order[new])
    place = np.concatenate([window_hashes(words, BASES[1]) for _, _, words in docs])[chosen] % np.uint64(ranges)
    by_range = np.argsort(place.astype(np.uint32), kind="stable")
    used, starts = np.unique(place[by_range], return_index=True)
    offsets = pa.array([*starts.tolist(), len(chosen)], pa.int32())
    chosen = chosen[by_range]
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (owner[chosen], hashes[chosen].view(np.int64))]
    yield sent_rows(used.astype(np.int64), *lists, pa.nulls(len(used), RUNS))

    found = [(doc, text, covered_runs(repeated[edges[n] : edges[n + 1]])) for n, (doc, text, _) in enumerate(docs) if repeated[edges[n] : edges[n + 1]].any()]
    if found:
        # Finished runs only pass through; negative ranges spread them evenly.
        spread = np.array([-1 - (text ^ 0x9E3779B97F4A7C15 * doc) % 2**40 for doc, text, _ in found], np.int64)
        runs = pa.array([[{"text": text, "start": a, "end": b} for a, b in runs] for _, text, runs in found], RUNS)
        yield sent_rows(spread, pa.array([[doc] for doc, _, _ in found], pa.list_(pa.int64())), pa.nulls(len(found), pa.list_(pa.int64())), runs)


def sent_rows(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["range", "doc_ids", "hashes", "runs"])


def find_windows(ranges: int, slice_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        known = WordHashes()
        docs, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                words = word_hashes(text, known)
                if len(words) >= LENGTH:
                    docs.append((doc, xxhash.xxh64_intdigest(text.encode()) >> 1, words))
                    size += len(words)
                if size >= slice_size:
                    yield from sent_windows(docs, ranges)
                    docs, size = [], 0
        if docs:
            yield from sent_windows(docs, ranges)

    return run


def bucket_of(ids, buckets: int):
    """The bucket of a document, for an array of ids; ``bucket_column`` does the same in Spark."""
    return np.mod(ids ^ ids >> 16 ^ ids >> 32, buckets)


def bucket_column(doc_id: Column, buckets: int) -> Column:
    mixed = doc_id.bitwiseXOR(F.shiftright(doc_id, 16)).bitwiseXOR(F.shiftright(doc_id, 32))
    return F.pmod(mixed, F.lit(buckets).cast("bigint"))


def count_windows(buckets: int) -> Callable[[pa.Table, np.ndarray], pa.Table | None]:
    """What documents hear about their windows: the hashes that a smaller document has."""

    def run(table: pa.Table, starts: np.ndarray) -> pa.Table | None:
        answers = [(np.zeros(0, np.int64),) * 2]
        for start, end in zip(starts, [*starts[1:], table.num_rows], strict=True):
            rows = table.slice(start, end - start)
            if rows.column("range")[0].as_py() < 0:
                continue
            hashes, ids = (pc.list_flatten(rows.column(c)).to_numpy() for c in ("hashes", "doc_ids"))
            order = np.argsort(hashes)
            same = np.diff(hashes[order]) == 0
            order = order[np.append(same, False) | np.append(False, same)]
            order = order[np.lexsort((ids[order], hashes[order]))]
            hashes, ids = hashes[order], ids[order]
            if len(ids):
                new = np.concatenate([[True], np.diff(hashes) != 0])
                later = ids != ids[np.flatnonzero(new)[np.cumsum(new) - 1]]
                answers.append((ids[later], hashes[later]))
        ids, hashes = map(np.concatenate, zip(*answers, strict=True))
        order = np.lexsort((ids, bucket_of(ids, buckets)))
        ids, hashes = ids[order], hashes[order]
        used, firsts = np.unique(bucket_of(ids, buckets), return_index=True)
        lists = [pa.ListArray.from_arrays(pa.array([*firsts.tolist(), len(ids)], pa.int32()), pa.array(x)) for x in (ids, hashes)]
        out = [pa.table([pa.array(used, pa.int64()), *lists, pa.nulls(len(used), RUNS)], ["bucket", "doc_ids", "hashes", "runs"])]
        done = table.filter(pc.is_valid(table.column("runs")))
        if done.num_rows:
            own = pc.list_flatten(done.column("doc_ids")).to_numpy()
            out.append(pa.table([pa.array(bucket_of(own, buckets)), *[done.column(c) for c in ("doc_ids", "hashes", "runs")]], ["bucket", "doc_ids", "hashes", "runs"]))
        return pa.concat_tables(out)

    return run


class Answers:
    """What the documents of one bucket have heard."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
        self.runs: dict[int, list[dict]] = {}

    def add(self, doc_ids: pa.ListScalar, hashes: pa.ListScalar, runs: pa.ListScalar) -> None:
        if runs.is_valid:
            self.runs.setdefault(doc_ids.values[0].as_py(), []).extend(runs.as_py())
        else:
            self.parts.append((doc_ids.values.to_numpy(), hashes.values.to_numpy()))

    def about(self, doc_id: int) -> tuple[np.ndarray, list[dict]]:
        if self.parts:
            ids, hashes = map(np.concatenate, zip(*self.parts, strict=True))
            order = np.argsort(ids, kind="stable")
            self.ids, self.hashes, self.parts = ids[order], hashes[order], []
        return self.hashes[slice(*np.searchsorted(self.ids, [doc_id, doc_id + 1]))], self.runs.get(doc_id, [])


def keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words of each text that its repeated windows cover.

    Rows come by bucket, first the answers and then the texts.
    """
    known, bucket, answers = WordHashes(), None, Answers()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        docs, counts, removed, rest = [], [], [], []
        columns = [batch.column(c) for c in ("text", "doc_ids", "hashes", "runs")]
        for at, (number, doc) in enumerate(zip(batch.column("bucket").to_pylist(), batch.column("doc_id").to_pylist(), strict=True)):
            if number != bucket:
                bucket, answers = number, Answers()
            text, *heard = (column[at] for column in columns)
            if not text.is_valid:
                answers.add(*heard)
                continue
            text = text.as_py()
            words = text.encode().split()
            hashes, runs = answers.about(doc)
            gone = [(r["start"], r["end"]) for r in runs if r["text"] == xxhash.xxh64_intdigest(text.encode()) >> 1]
            if len(hashes):
                gone += covered_runs(np.isin(window_hashes(word_hashes(text, known), BASES[0]).view(np.int64), hashes))
            gone = joined_runs(gone)
            edges = [0, *[edge for run in gone for edge in run], len(words)]
            docs.append(doc)
            counts.append(len(words))
            removed.append([{"start": a, "end": b} for a, b in gone])
            rest.append(b" ".join(word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in words[a:b]).decode())
        arrays = [pa.array(docs, pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, kind), pa.array(rest, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "removed", "kept"])


def joined_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(out.pop()[1], end)
        out.append((start, end))
    return out


def without_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slice_size: int = SLICE) -> DataFrame:
    """``doc_id, n_words``, the ``removed`` runs of words ``(start, end)`` and the ``kept`` words of every document."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), whole_text(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and the space after it take about six bytes.
    ranges = max(4 * parts, size // (6 * RANGE))
    # An odd number tells apart ids that are all even.
    buckets = ranges | 1
    heard = map_runs(map_batches(texts, find_windows(ranges, slice_size), SENT), ["range"], [], count_windows(buckets), HEARD)
    rows = heard.unionByName(texts.withColumn("bucket", bucket_column(F.col("doc_id"), buckets)), allowMissingColumns=True)
    met = rows.repartition(parts, "bucket").sortWithinPartitions("bucket", F.col("text").isNotNull())
    kept = map_batches(met, keep_rest, "doc_id bigint, n_words bigint, removed array<struct<start: bigint, end: bigint>>, kept string")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def documents_without_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the windows of earlier ones, as a digest."""
    cut = without_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
