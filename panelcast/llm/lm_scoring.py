"""Score documents with a stupid-backoff n-gram model counted on the corpus.

Every n-gram that can matter to a score is counted, single words included, so
the count tables grow with the corpus.  Documents are dealt into blocks.  A block
counts its distinct n-grams and sends them, as sorted hashes, to the parts of the
count table that cover their ranges.  A part adds up the counts of all blocks and
answers each block how often others hold its n-grams.  With that the scores are
summed per document.  A block sends an n-gram once however often it holds it, so
a frequent word makes no hot key.  Sorted hashes travel as the gaps between them
and answers as counts in the same order, which takes 3 to 5 bytes an n-gram.

N-grams of up to ``SHORT`` words are counted first.  Other texts can hold a longer
one only if they hold each of its short ones, so a block sends just those.  This
leaves every count that a score uses exact, and most long n-grams stay at home.

An n-gram seen in other text scores its count over that of its first words,
otherwise ``BACKOFF`` times the score without its first word.  A document's
own occurrences don't count, so no text vouches for itself.  A word that no
other text has scores as if it had been seen once.

Defined results: a null or empty text has no words and the score null.  Ids
are unique.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import whole_text
from panelcast.session import ship_package

#: Pairs alone can't tell text whose longer sequences occur nowhere; five words are the usual reach of this model.
ORDER = 5
SHORT = 3
BACKOFF = 0.4
BLOCK_BYTES = 16_000_000
#: Among 10^10 different n-grams of one length, one in 28,000 shares its hash with another.
HASH_BITS = 48
MIX = np.uint64(0x9E3779B97F4A7C15)
COUNTED = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("words", pa.int64()), ("size", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
COUNTED_ROWS = "block bigint, part bigint, words bigint, size bigint, grams binary, counts binary"
ANSWER_ROWS = "block bigint, part bigint, words bigint, size bigint, counts binary"


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and how many words each text has."""
    held = [text.encode() for text in texts]
    data = np.frombuffer(b"\n".join([b"", *held, b" " * 8]), np.uint8)
    blank = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2].copy(), edges[1::2]
    sizes = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in held)])))
    # Eight bytes at a time; what lies behind the word's end is shifted out.
    hashes, eights, open_words = (ends - starts).astype(np.uint64), np.lib.stride_tricks.sliding_window_view(data, 8), slice(None)
    while len(at := starts[open_words]):
        beyond = np.maximum(8 - (ends[open_words] - at), 0).astype(np.uint64)
        mixed = (hashes[open_words] ^ (eights[at].view("<u8").ravel() << beyond * np.uint64(8))) * MIX
        hashes[open_words] = mixed ^ (mixed >> np.uint64(32))
        starts[open_words] += 8
        open_words = np.flatnonzero(starts < ends) if isinstance(open_words, slice) else open_words[starts[open_words] < ends[open_words]]
    return hashes, sizes


def ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each n-gram of a text; the length is part of it."""
    grams = np.full(max(len(words) - length + 1, 0), length, np.uint64)
    for i in range(length):
        grams = (grams ^ words[i : i + len(grams)]) * MIX
        grams ^= grams >> np.uint64(32)
    return (grams >> np.uint64(64 - HASH_BITS)).view(np.int64)


def pack(numbers: np.ndarray) -> bytes:
    """Compressed integers; bytes of the same weight lie side by side, as the high ones are mostly alike."""
    return pa.compress(np.stack([(numbers >> 8 * i).astype(np.uint8) for i in range(8)]).tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    weights = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(weights.reshape(8, size).T).view("<i8").ravel()


def sort_hashes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes and, as a stable ``argsort`` gives them, their places."""
    # Sorting numbers is many times faster than sorting places, so most of a hash is sorted with its place behind it.
    bits = len(grams).bit_length()
    nearly = np.sort(grams >> max(HASH_BITS + bits - 63, 0) << bits | np.arange(len(grams))) & ((1 << bits) - 1)
    grams = grams[nearly]
    order = np.argsort(grams, kind="stable")
    return grams[order], nearly[order]


def changes(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def run_lengths(new: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(new), append=len(new))


class Texts:
    """The words of some texts, one text after the other."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))

    def starts(self, length: int, short: np.ndarray | None) -> np.ndarray:
        """Where the n-grams start that other texts may hold; ``short`` counts those of ``SHORT`` words elsewhere."""
        if length <= SHORT or short is None:
            return np.flatnonzero(self.left >= length)
        held = np.pad(short > 0, (0, length))
        return np.flatnonzero(np.lib.stride_tricks.sliding_window_view(held, length - SHORT + 1).all(axis=1))

    def counts(self, length: int, short: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct n-grams that other texts may hold, and how often these texts do."""
        return np.unique(ngrams(self.words, length)[self.starts(length, short)], return_counts=True)

    def elsewhere(self, length: int, others: np.ndarray, short: np.ndarray | None = None) -> np.ndarray:
        """For each word, how often the corpus has the n-gram that starts there outside its text.

        ``others`` says how often other blocks have each n-gram of ``counts``.
        """
        at = self.starts(length, short)
        grams, order = sort_hashes(ngrams(self.words, length)[at])
        at = at[order]
        new = changes(grams)
        own, within = run_lengths(new), run_lengths(new | changes(self.text[at]))
        found = np.zeros(len(self.words), np.int64)
        found[at] = np.repeat(others + own, own) - np.repeat(within, within)
        return found

    def log_scores(self, total: int, elsewhere: Iterable[np.ndarray]) -> np.ndarray:
        """Sum of the log10 scores of each text's words in a corpus of ``total`` words; ``elsewhere`` has the counts of each length."""
        for length, seen in enumerate(elsewhere, 1):
            if length == 1:
                scores = np.log10(np.maximum(seen, 1)) - np.log10(np.maximum(total - self.sizes, 1))[self.text]
            else:
                scores[np.flatnonzero(self.left >= length) + length - 1] += np.log10(BACKOFF)
                at = np.flatnonzero(seen)
                scores[at + length - 1] = np.log10(seen[at] / before[at])
            before = seen
        return np.bincount(self.text, scores, len(self.sizes))


def log_score(words: np.ndarray, total: int, grams: np.ndarray, counts: np.ndarray, order: int) -> float:
    """The score of one text by a table of sorted n-grams and their counts, which include the text's own."""
    text, elsewhere = Texts(words, np.array([len(words)])), []
    for length in range(1, order + 1):
        own, n = text.counts(length)
        elsewhere.append(text.elsewhere(length, counts[np.searchsorted(grams, own)] - n))
    return float(text.log_scores(total, elsewhere)[0])


def counted_rows(block: int, words: int, ranges: int, first: int, grams: np.ndarray, counts: np.ndarray) -> pa.Table:
    """A block's sorted n-grams and their counts, a row for each of ``ranges`` ranges of hashes."""
    ends = np.searchsorted(grams, [(i << HASH_BITS) // ranges for i in range(ranges + 1)])
    spans = [slice(start, end) for start, end in zip(ends[:-1], ends[1:], strict=True)]
    rows = [(block, first + i, words, s.stop - s.start, pack(np.diff(grams[s], prepend=0)), pack(counts[s])) for i, s in enumerate(spans)]
    return pa.table([list(column) for column in zip(*rows, strict=True)], COUNTED)


def counts_of_others(rows: pa.Table) -> pa.Table:
    """How often other blocks hold the n-grams of each row, in the row's order, and how many words the corpus has."""
    sizes, held = rows.column("size").to_pylist(), {name: rows.column(name).to_pylist() for name in ("grams", "counts")}
    grams = np.concatenate([np.cumsum(unpack(g, n)) for g, n in zip(held["grams"], sizes, strict=True)])
    counts = np.concatenate([unpack(c, n) for c, n in zip(held["counts"], sizes, strict=True)])
    grams, order = sort_hashes(grams)
    new, others = changes(grams), -counts
    if len(grams):
        others[order] += np.repeat(np.add.reduceat(counts[order], np.flatnonzero(new)), run_lengths(new))
    answers = [pack(part) for part in np.split(others, np.cumsum(sizes)[:-1])]
    words = np.full(len(sizes), sum(rows.column("words").to_pylist()))
    return pa.table({"block": rows.column("block"), "part": rows.column("part"), "words": words, "size": rows.column("size"), "counts": answers})


def backoff_scores(docs: DataFrame, order: int = ORDER, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, log_score`` and ``per_word``, the mean log10 score of a word."""
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), whole_text(text_col).alias("text"))
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    ranges = 1 + blocks // 2  # a range of one length then has about as many n-grams as two blocks
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(texts: pa.Table) -> Texts:
        return Texts(*split_words(texts.column("text").to_pylist()))

    def send(key: tuple, texts: Texts, lengths: Iterable[int], short: np.ndarray | None = None) -> pa.Table:
        return pa.concat_tables([counted_rows(key[0].as_py(), len(texts.words), ranges, n * ranges, *texts.counts(n, short)) for n in lengths])

    def others(answers: pa.Table, length: int) -> np.ndarray:
        part = answers.column("part")
        rows = answers.filter(pc.and_(pc.greater_equal(part, length * ranges), pc.less(part, (length + 1) * ranges))).sort_by("part")
        return np.concatenate([unpack(c.as_py(), n.as_py()) for c, n in zip(rows.column("counts"), rows.column("size"), strict=True)])

    def count_short(key, table):
        return send(key, read(table), range(1, min(order, SHORT) + 1))

    def count_long(key, table, answers):
        texts = read(table)
        return send(key, texts, range(SHORT + 1, order + 1), texts.elsewhere(SHORT, others(answers, SHORT)))

    def add_up(key, table, answers):
        texts = read(table)

        def elsewhere():
            short = None
            for length in range(1, order + 1):
                found = texts.elsewhere(length, others(answers, length), short)
                short = found if length == SHORT else short
                yield found

        scores = texts.log_scores(answers.column("words")[0].as_py(), elsewhere())
        return pa.table({"doc_id": table.column("doc_id"), "n_words": texts.sizes, "log_score": pa.array(scores, mask=texts.sizes == 0)})

    def by_part(counted: DataFrame) -> DataFrame:
        return counted.repartition(parts, "part").groupBy("part").applyInArrow(counts_of_others, ANSWER_ROWS)

    ship_package()
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))).repartition(parts, "block").groupBy("block")
    answers = by_part(blocked.applyInArrow(count_short, COUNTED_ROWS))
    if order > SHORT:
        answers = answers.union(by_part(blocked.cogroup(answers.groupBy("block")).applyInArrow(count_long, COUNTED_ROWS)))
    scored = blocked.cogroup(answers.groupBy("block")).applyInArrow(add_up, "doc_id bigint, n_words bigint, log_score double")
    return scored.withColumn("per_word", F.col("log_score") / F.col("n_words"))


def scored_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable every document is from the rest of the corpus."""
    return backoff_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))
