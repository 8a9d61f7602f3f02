"""Remove repeated passages: every 100-byte string that also starts earlier.

1. Each window of 100 bytes is anchored at the 32-byte gram with the smallest
   hash in it, so equal windows always have equal anchors, and only about
   every thirtieth position has to be compared.  Windows with one anchor form
   its context.
2. Anchors are shuffled by gram hash.  A context that occurred before is
   repeated as a whole.  Copies within an Arrow batch combine before the
   shuffle.
3. What remains are anchors with several different contexts: the ends of
   repeated passages.  Their texts are compared byte by byte: the suffixes of
   the contexts are sorted, a stack scan over the common prefixes of neighbours
   walks the tree of prefix intervals, and intervals whose members differ in
   the byte before them are the maximal repeats, with all occurrences.  All
   but the earliest occurrence are removed.
4. An anchor with more than ``BLOCK`` contexts is compared in blocks.  Windows
   that are the first in their block are then compared by a 128-bit digest, so
   no task holds all contexts and no repeat is lost.

Positions count in UTF-8 bytes; documents are ordered by id and matches never
cross documents.  Defined results: a null text is empty, and texts shorter
than 100 bytes lose nothing.  Ids are unique; a null id counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, map_runs, stored, whole_text

#: Length of a repeated string that counts, and of the strings that anchor it, in bytes.
LENGTH, GRAM = 100, 32
#: Bytes handled at a time inside a long text.
PIECE = 1 << 20
#: Contexts of one anchor compared in one task.
BLOCK = 8_192
#: What becomes of an anchor: its context occurred before, or must be compared.
ANCHOR, COVERED, COMPARE = 0, 1, 2
#: Stands for a null id.
NO_ID = -(2**63)
ANCHORS = "kind int, gram bigint, context bigint, doc_id bigint, span bigint"

_seeds = np.random.default_rng(20240301)
BYTE_VALUES = _seeds.integers(0, 2**63, (2, 256), dtype=np.uint64)
BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)
INVERSES = np.array([pow(int(b), -1, 2**64) for b in BASES], np.uint64)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]))


POWERS = _powers(BASES[1], PIECE + LENGTH)
INVERSE_POWERS = _powers(INVERSES[1], PIECE + LENGTH)


def _gram_hashes(values: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on, by doubling the length."""
    hashes, length, base = BYTE_VALUES[0][values], 1, int(BASES[0])
    while length < GRAM:
        hashes = hashes[:-length] * np.uint64(pow(base, length, 2**64)) + hashes[length:]
        length *= 2
    return hashes * np.uint64(0xC2B2AE3D27D4EB4F) ^ hashes >> np.uint64(29)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among ``width`` neighbours from each position on."""
    least, length = values, 1
    while 2 * length <= width:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    rest = width - length
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a piece of text: gram hash, context hash, packed span.

    Each window of ``LENGTH`` bytes is anchored at the gram with the smallest
    hash in it, so equal windows have equal anchors.  Windows with the same
    anchor follow each other; their union is the anchor's context.  The span
    packs the first window's start, the number of further windows and the
    anchor's offset.
    """
    grams = _gram_hashes(text)
    places = np.arange(len(grams), dtype=np.uint64)
    least = _sliding_least(grams >> np.uint64(32) << np.uint64(32) | places, LENGTH - GRAM + 1)
    at = (least & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    more = np.diff(np.append(first, len(at))) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[1][text] * POWERS[: len(text)])])
    context = (sums[first + more + LENGTH] - sums[first]) * INVERSE_POWERS[first]
    offset = at[first] - first
    shape = (more << 7 | offset).astype(np.uint64)
    context = (context ^ context >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + shape * np.uint64(0xD6E8FEB86659FD93)
    return grams[at[first]].view(np.int64), context.view(np.int64), first << 14 | more << 7 | offset


def text_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a whole text, taken in pieces that overlap by one window."""
    found = [(np.zeros(0, np.int64),) * 3]
    for start in range(0, len(text) - LENGTH + 1, PIECE - LENGTH + 1):
        gram, context, span = anchors(np.frombuffer(text[start : start + PIECE], np.uint8))
        found.append((gram, context, span + (start << 14)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _rows(kind, gram, context, doc_id, span) -> pa.RecordBatch:
    kind = np.full(len(gram), kind, np.int32) if np.isscalar(kind) else kind.astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (kind, gram, context, doc_id, span)], names=["kind", "gram", "context", "doc_id", "span"])


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All anchors of the texts; of equal contexts in a batch only the earliest stays open."""
    for batch in batches:
        found = [text_anchors(text.as_py().encode()) for text in batch.column("text")]
        if not found:
            continue
        gram, context, span = map(np.concatenate, zip(*found, strict=True))
        doc_id = np.repeat(batch.column("doc_id").to_numpy(), [len(f[0]) for f in found])
        order = np.lexsort((span, doc_id, context, gram))
        gram, context, span, doc_id = gram[order], context[order], span[order], doc_id[order]
        again = np.zeros(len(gram), bool)
        again[1:] = (gram[1:] == gram[:-1]) & (context[1:] == context[:-1])
        # Decided rows only pass through; their own place as key spreads them evenly.
        gram = np.where(again, doc_id * 1_000_003 + span, gram)
        yield _rows(np.where(again, COVERED, ANCHOR), gram, context, doc_id, span)


def settle_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted anchors, those covered by an earlier equal context and those to compare.

    Only the first anchor of the latest gram is remembered between batches.
    """
    last, waiting = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        kind, gram, context, doc_id, span = (c.to_numpy() for c in batch.columns)
        if (kind == COVERED).all():
            yield _rows(COVERED, gram, context, doc_id, span)
            continue
        done = kind == COVERED
        yield _rows(COVERED, gram[done], context[done], doc_id[done], span[done])
        gram, context, doc_id, span = gram[~done], context[~done], doc_id[~done], span[~done]
        same_gram, same = np.zeros(len(gram), bool), np.zeros(len(gram), bool)
        same_gram[1:] = gram[1:] == gram[:-1]
        same[1:] = same_gram[1:] & (context[1:] == context[:-1])
        if last is not None:
            same_gram[0] = gram[0] == last[0]
            same[0] = same_gram[0] and context[0] == last[1]
        yield _rows(COVERED, gram[same], context[same], doc_id[same], span[same])
        # A gram's first context has to be compared once a second one turns up.
        another = same_gram & ~same
        opening = np.flatnonzero(~same_gram)
        of_gram = np.cumsum(~same_gram) - 1
        several = np.zeros(len(opening) + 1, bool)
        several[of_gram[another]] = True  # -1, the last place, stands for the gram carried over
        if several[-1] and waiting is not None:
            yield _rows(COMPARE, *waiting)
            waiting = None
        compare = another.copy()
        compare[opening[several[:-1]]] = True
        if len(opening):
            final = opening[-1]
            waiting = None if several[len(opening) - 1] else tuple(x[final : final + 1].copy() for x in (gram, context, doc_id, span))
        yield _rows(COMPARE, gram[compare], context[compare], doc_id[compare], span[compare])
        last = (gram[-1], context[-1])


def maximal_repeats(texts: list[bytes], windows: list[int]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats among the suffixes of some texts: length and all occurrences.

    Suffixes start in the first ``windows[i]`` bytes of text i.  An occurrence
    is a text's number and the start in it.
    """
    suffixes = sorted((text[i:], n, i) for n, text in enumerate(texts) for i in range(windows[n]))
    heads = [s[0][:LENGTH] for s in suffixes]
    stack: list[tuple[int, int]] = []
    for at in range(1, len(suffixes) + 1):
        common = 0
        if at < len(suffixes) and heads[at] == heads[at - 1]:
            a, b = suffixes[at - 1][0], suffixes[at][0]
            common = shorter = min(len(a), len(b))
            if a[:shorter] != b[:shorter]:
                differ = int.from_bytes(a[:shorter], "big") ^ int.from_bytes(b[:shorter], "big")
                common = shorter - (differ.bit_length() + 7) // 8
        left = at - 1
        while stack and stack[-1][0] > common:
            length, left = stack.pop()
            members = [s[1:] for s in suffixes[left:at]]
            # A start of a text has no known byte before it and counts as different.
            if len({texts[n][i - 1] if i else -1 - n for n, i in members}) > 1:
                yield length, members
        if common and (not stack or stack[-1][0] < common):
            stack.append((common, left))


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs ``(start, stop)`` without overlaps."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def compare_contexts(table: pa.Table, starts: np.ndarray) -> pa.Table:
    """Repeats among the contexts of each anchor, as ``doc_id, start, length``.

    Where an anchor has several blocks, windows that have no earlier equal in
    theirs come along with a digest.
    """
    doc_ids, firsts, windows = (table.column(c).to_pylist() for c in ("doc_id", "start", "windows"))
    blocks, texts = table.column("blocks").to_numpy(), table.column("bytes").to_pylist()
    out: list[tuple[int, int, int, bytes | None]] = []
    for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), len(texts)], strict=True):
        gone: list[list[tuple[int, int]]] = [[] for _ in range(begin, end)]
        for length, members in maximal_repeats(texts[begin:end], windows[begin:end]):
            places = [(doc_ids[begin + n], firsts[begin + n] + i) for n, i in members]
            first = min(places)
            for (n, i), place in zip(members, places, strict=True):
                if place != first:
                    gone[n].append((i, i + length))
        for n, repeats in enumerate(gone, begin):
            out += [(doc_ids[n], firsts[n] + i, stop - i, None) for i, stop in merged(repeats)]
            if blocks[begin] > 1:
                repeated = {i for start, stop in repeats for i in range(start, stop - LENGTH + 1)}
                single = [i for i in range(windows[n]) if i not in repeated]
                out += [(doc_ids[n], firsts[n] + i, LENGTH, xxhash.xxh3_128_digest(texts[n][i : i + LENGTH])) for i in single]
    doc_id, start, length, digest = zip(*out, strict=True) if out else ((), (), (), ())
    return pa.table({"doc_id": pa.array(doc_id, pa.int64()), "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "digest": pa.array(digest, pa.binary())})


def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each context to compare."""
    for batch in batches:
        out = []
        for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places").to_pylist(), strict=True):
            text = text.as_py().encode() if places else b""
            for place in places or ():
                start, more = place["span"] >> 14, place["span"] >> 7 & 127
                out.append((place["gram"], doc_id, start, more + 1, text[start : start + more + LENGTH]))
        gram, doc_id, start, windows, cut = zip(*out, strict=True) if out else ((),) * 5
        arrays = [pa.array(x, pa.int64()) for x in (gram, doc_id, start, windows)]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array(cut, pa.binary())], names=["gram", "doc_id", "start", "windows", "bytes"])


def keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the repeats of each text into runs and leave out their bytes."""
    for batch in batches:
        runs, rest = [], []
        for text, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
            text = np.frombuffer(text.as_py().encode(), np.uint8)
            edges = np.zeros(len(text) + 1, np.int64)
            if repeats.is_valid and len(repeats):
                start, length = (repeats.values.field(f).to_numpy() for f in ("start", "length"))
                np.add.at(edges, start, 1)
                np.add.at(edges, start + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            runs.append([{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2], strict=True)])
            rest.append(text[~gone].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(rest, pa.binary())], names=["doc_id", "removed", "kept"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """``doc_id``, the ``removed`` runs ``(start, end)`` and the ``kept`` bytes of every document."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), whole_text(text_col).alias("text"))
    found = map_batches(texts, find_anchors, ANCHORS).repartition(parts, "gram")
    ordered = found.sortWithinPartitions("gram", "context", "doc_id", "span")
    settled = stored(map_batches(ordered, settle_anchors, ANCHORS).drop("context"))

    # Both joins below are outer ones, so that they read the same shuffled texts.
    dealt = texts.repartition(parts, "doc_id")
    unclear = settled.where(F.col("kind") == COMPARE)
    places = unclear.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "span")).alias("places"))
    contexts = map_batches(dealt.join(places, "doc_id", "left"), cut_contexts, "gram bigint, doc_id bigint, start bigint, windows bigint, bytes binary")
    blocks = unclear.groupBy("gram").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    compared = map_runs(
        contexts.join(blocks, "gram").withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.col("blocks"))),
        ["gram", "block"],
        ["doc_id", "start"],
        compare_contexts,
        "doc_id bigint, start bigint, length bigint, digest binary",
    )
    # A digest occurs at most once in each block.
    place = F.struct("doc_id", "start")
    alone = F.when(F.col("digest").isNull(), F.xxhash64("doc_id", "start"))
    earliest = F.min(place).over(Window.partitionBy("digest", alone))
    later = compared.withColumn("first", earliest).where(F.col("digest").isNull() | (place != F.col("first")))
    covered = settled.where(F.col("kind") == COVERED).select(
        "doc_id",
        F.shiftright("span", 14).alias("start"),
        (F.shiftright("span", 7).bitwiseAND(127) + LENGTH).alias("length"),
    )
    repeats = covered.union(later.select("doc_id", "start", "length")).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("repeats"))
    rest = map_batches(
        dealt.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats"),
        keep_rest,
        "doc_id bigint, removed array<struct<start: bigint, end: bigint>>, kept binary",
    )
    return rest.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as a digest."""
    cut = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
