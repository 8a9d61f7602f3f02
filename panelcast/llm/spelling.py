"""Group spelling variants: words that differ by one letter, the rare one taken for a form of the frequent.

1. Words of whole texts are counted.
2. Of two words that differ by one inserted, deleted or replaced letter, one half
   is the same in both.  So every word is looked up twice: with its first half as
   it is and one error after it, and with its last half as it is and one error
   before it.  Written backwards, the second is the first again.
3. The vocabulary is dealt to shards by range, once as it is and once backwards.
   A half selects the shards that have words beginning with it, mostly one.
4. Each shard keeps its words, with delimiters between them, in an FM-index.  The
   known half narrows an interval of suffix ranks, which is then extended letter by
   letter, with every possible error once, to whole words.

A word's form is the most frequent word near it (of equals the smallest), if that
one is at least ``ratio`` times as frequent.  Its root is found by following forms.

Defined results: words are runs of the letters in ``LETTERS``, A-Z lower-cased; a
null text has none.  Every word gets a row, with or without near words.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, stored, whole_text
from panelcast.session import cut_lineage

LETTERS = r"[a-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT, RATIO = 6, 5, 5
#: Words of a shard, and first letters by which shards are told apart.
SHARD, BORDER = 20_000, 64
FOUND = "word string, n_near bigint, near struct<less: bigint, word: string>"


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the words of all texts that are long and frequent enough."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(whole_text(text_col), capitals, capitals.lower()), F.lit(LETTERS), F.lit(0))
    long = docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class WordIndex:
    """FM-index over words written backwards, so that a search reads them from their first letter on.

    The text is the sorted backward words with a delimiter, the smallest letter,
    around each.  The suffixes that start with a delimiter therefore rank like the words.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(words, key=lambda word: word[::-1])
        self.letters, text = np.unique(code_points("\0".join(["", *[word[::-1] for word in self.words], ""])), return_inverse=True)
        self.size = len(text)
        rows = suffix_order(text)
        # Entry (letter, rank) for the letter before each suffix, in order: its place is where that letter leads.
        self.steps = np.sort(text[rows - 1] * self.size + np.arange(self.size))

    def codes(self, words: list[str]) -> np.ndarray:
        """Letters of words of one length as numbers; -1 where no word has the letter."""
        points = code_points("".join(words)).reshape(len(words), -1)
        places = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[places] == points, places, -1)

    def step(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of ranks after one more letter; empty for unknown letters."""
        low, high = (np.searchsorted(self.steps, letter * self.size + at) for at in (low, high))
        return low, np.where(letter < 0, low, high)

    def near(self, words: list[str], exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given word and an indexed one that share the first ``exact`` letters and differ by one error after them.

        The words have one length.
        """
        codes = self.codes(words)
        length, kinds = codes.shape[1], np.arange(1, len(self.letters))
        query = np.arange(len(words))
        low, high = self.step(np.zeros(len(words), np.int64), np.full(len(words), self.size), np.zeros(len(words), np.int64))
        off = (np.zeros(0, np.int64),) * 3
        for at in range(length + 1):
            if at >= exact:
                # Every letter is tried once: as an extra one, or in place of the next.
                letter = np.tile(kinds, len(query))
                tried = np.repeat(query, len(kinds)), *self.step(np.repeat(low, len(kinds)), np.repeat(high, len(kinds)), letter)
                some = tried[1] < tried[2]
                tried, letter = tuple(x[some] for x in tried), letter[some]
                off = joined(off, tried)
            if at == length:
                break
            off = off[0], *self.step(off[1], off[2], codes[off[0], at])
            if at >= exact:
                other = letter != codes[tried[0], at]
                off = joined(off, tuple(x[other] for x in tried), (query, low, high))
            off = tuple(x[off[1] < off[2]] for x in off)
            low, high = self.step(low, high, codes[query, at])
            some = low < high
            query, low, high = query[some], low[some], high[some]
        low, high = self.step(off[1], off[2], np.zeros(len(off[0]), np.int64))
        some = low < high
        # A whole word is one suffix; the one of rank 0 is the delimiter at the end.
        pairs = np.unique(off[0][some] * self.size + low[some] - 1)
        return pairs // self.size, pairs % self.size


def joined(*states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return tuple(map(np.concatenate, zip(*states, strict=True)))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the sorted suffixes, by doubling the compared length."""
    rank, length = text.astype(np.int64), 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[: len(text) - length] = rank[length:] + 1
        both = rank * (len(text) + 1) + after
        order = np.argsort(both, kind="stable")
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(both[order]) != 0]))
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


def known_letters(length: int, backwards: bool) -> int:
    """How much of a word, read in its direction, is looked up as it is: its first or its last half."""
    return length - length // 2 if backwards else length // 2


def ask_shards(borders: list[tuple[int, bool, str, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each word with every shard that may have words beginning with its known half.

    ``borders`` has the number, direction, first and last key of each shard, in order.
    """
    sides = {side: [b for b in borders if b[1] == side] for side in (False, True)}
    firsts, lasts = ({side: [b[at] for b in sides[side]] for side in sides} for at in (2, 3))

    def run(batches):
        for batch in batches:
            shards, words = [], []
            for word in batch.column("word").to_pylist():
                for side in sides:
                    known = (word[::-1] if side else word)[: min(known_letters(len(word), side), BORDER)]
                    start = bisect_left(lasts[side], known, key=lambda last: last[: len(known)])
                    end = bisect_right(firsts[side], known, key=lambda first: first[: len(known)])
                    shards += [b[0] for b in sides[side][start:end]]
                    words += [word] * max(end - start, 0)
            nothing = pa.nulls(len(words), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array([True] * len(words), pa.bool_()), pa.nulls(len(words), pa.bool_()), pa.array(words, pa.string()), nothing], names=["shard", "asks", "backwards", "word", "n"])

    return run


def answer(index: WordIndex, counts: dict[str, int], backwards: bool, words: list[str]) -> pa.RecordBatch:
    """For each word the number of its near words in a shard, and the most frequent of them."""
    n = np.array([counts[word[::-1] if backwards else word] for word in index.words], np.int64)
    plain = [word[::-1] for word in index.words] if backwards else index.words
    by_name = np.empty(len(plain), np.int64)
    by_name[sorted(range(len(plain)), key=plain.__getitem__)] = np.arange(len(plain))
    out = []
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    for length, group in by_length.items():
        query, found = index.near([word[::-1] for word in group] if backwards else group, known_letters(length, backwards))
        if backwards:
            # Words that also share the first half are found by it.
            half = length // 2
            new = np.array([not plain[v].startswith(group[q][:half]) for q, v in zip(query.tolist(), found.tolist(), strict=True)], bool)
            query, found = query[new], found[new]
        best = np.lexsort((by_name[found], -n[found], query))
        of_query, first, size = np.unique(query[best], return_index=True, return_counts=True)
        out += [(group[q], s, {"less": -int(n[v]), "word": plain[v]}) for q, s, v in zip(of_query.tolist(), size.tolist(), found[best][first].tolist(), strict=True)]
    word, n_near, near = zip(*out, strict=True) if out else ((), (), ())
    kind = pa.struct([("less", pa.int64()), ("word", pa.string())])
    return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(n_near, pa.int64()), pa.array(near, kind)], names=["word", "n_near", "near"])


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by shard, first its own words, then those that ask it."""
    shard, index, counts, backwards = None, None, {}, False
    for batch in batches:
        rows = batch.to_pydict()
        asked: list[str] = []
        for number, asks, side, word, n in zip(*[rows[c] for c in ("shard", "asks", "backwards", "word", "n")], strict=True):
            if number != shard:
                if asked:
                    index = index or WordIndex([w[::-1] if backwards else w for w in counts])
                    yield answer(index, counts, backwards, asked)
                shard, index, counts, asked = number, None, {}, []
            if asks:
                asked.append(word)
            else:
                counts[word], backwards = n, side
        if asked:
            index = index or WordIndex([w[::-1] if backwards else w for w in counts])
            yield answer(index, counts, backwards, asked)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word, n`` that has any: ``n_near`` and ``near``, its most frequent near word."""
    spark = words.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = words.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
    key = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    dealt = both.withColumn("key", key).repartitionByRange(2 * max(1, ceil(words.count() / SHARD)), "backwards", "key")
    # The checkpoint fixes the shards, whose borders tell which of them a word has to ask.
    shards = cut_lineage(dealt.select(F.spark_partition_id().cast("bigint").alias("part"), "backwards", "key", "word", "n"))
    # A part that has words in both directions counts as two shards.
    shards = shards.withColumn("shard", 2 * F.col("part") + F.col("backwards").cast("bigint"))
    start = F.substring("key", 1, BORDER)
    borders = shards.groupBy("shard", "backwards").agg(F.min(start), F.max(start)).orderBy("shard").collect()
    asking = map_batches(words.select("word"), ask_shards([tuple(b) for b in borders]), "shard bigint, asks boolean, backwards boolean, word string, n bigint")
    own = shards.select("shard", F.lit(False).alias("asks"), "backwards", "word", "n")
    rows = own.union(asking).repartition(parts, "shard").sortWithinPartitions("shard", "asks")
    found = map_batches(rows, search_shards, FOUND)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def spelling_variants(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """``word, n, n_near, form, form_n`` and ``root`` for every one of the distinct ``word, n``."""
    words = stored(words.select("word", "n"))
    frequent = -F.col("near.less") >= F.col("n") * ratio
    found = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("near.word")).alias("form"),
        F.when(frequent, -F.col("near.less")).alias("form_n"),
    )
    found = stored(found)
    # Each form is ``ratio`` times as frequent as the last, which bounds the way to a root; every round doubles the part that is done.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(log(most) / log(ratio) + 1, 2))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
