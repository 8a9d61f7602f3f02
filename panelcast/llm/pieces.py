"""SentencePiece encoding and decoding with a byte-pair vocabulary.

For every prefix of a word the byte-pair encoding has exactly one last piece.
An Aho-Corasick automaton lists the vocabulary pieces that end at each
position; the one that may follow the last piece of the prefix before it is
stored, and the ids are read backwards from the end.  Two pieces may follow
each other if merging their characters gives just these two pieces again.
The work is linear in the length of a word, however long it is.

Only the vocabulary (bounded, about half a megabyte) travels with the tasks.
Supported are byte-pair models with byte fallback, a leading space mark and no
other normalisation, in whose pieces the space mark occurs only in front.

Defined results: a null or empty text has only the end id and decodes to the
empty text.  A column that has the name of a result is replaced.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from panelcast.llm.batches import add_column, whole_text

SPACE = "▁"
NEVER = float("-inf")
START = 2**31 - 1
#: Words kept with their ids, and the longest of them, in characters.
CACHED_WORDS, CACHED_LENGTH = 500_000, 48
DIGESTS = ("n_tokens", "ids_sha256", "decoded_sha256")


class Vocabulary:
    """The pieces of a model: text, id and merge priority of each."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], byte_ids: list[int], end_id: int, size: int):
        self.pieces, self.scores, self.byte_ids, self.end_id, self.size = pieces, scores, byte_ids, end_id, size

    @classmethod
    def from_model(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        if any(map(model.is_unused, ids)):
            raise ValueError("models with unused pieces are not supported")
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = {model.id_to_piece(i): i for i in normal}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece holds a space mark behind other characters")
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = {p: model.get_score(i) for p, i in pieces.items()}
        return cls(pieces, scores, byte_ids, model.eos_id(), model.get_piece_size())


class WordEncoder(dict):
    """Maps a word, with the space marks before it, to its ids; keeps the frequent short ones."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        super().__init__()
        self.vocabulary, self.follows, self.histories = vocabulary, {}, {}
        self.texts = {START: "", **{i: piece for piece, i in vocabulary.pieces.items()}}
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.pieces.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def merges(self, piece: str) -> list[tuple[float, str, str]]:
        """How a piece forms by itself: before each merge its score and the first and last part.

        The best pair merges first, the leftmost of equals.  The last entry has
        no next merge; a piece that never becomes whole has no entries.
        """
        known = self.histories.get(piece)
        if known is None:
            parts, scores, known = list(piece), self.vocabulary.scores, []
            while len(parts) > 1:
                best, at = NEVER, -1
                for i in range(len(parts) - 1):
                    score = scores.get(parts[i] + parts[i + 1], NEVER)
                    if score > best:
                        best, at = score, i
                if at < 0:
                    break
                known.append((best, parts[0], parts[-1]))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = [*known, (NEVER, piece, piece)] if len(parts) == 1 else []
            self.histories[piece] = known
        return known

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether both pieces form with no merge across their border; ``before`` is empty at a start."""
        right = self.merges(piece)
        if not before or not right:
            return bool(right)
        left, scores, i, j = self.merges(before), self.vocabulary.scores, 0, 0
        while True:
            (next_left, _, end), (next_right, start, _) = left[i], right[j]
            across = scores.get(end + start, NEVER)
            if across > next_left and across >= next_right and across > NEVER:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def encode(self, word: str) -> list[int]:
        follows, texts, size = self.follows, self.texts, len(word)
        # The last piece of each prefix; START also stands for a character outside the vocabulary.
        last, reached = [START] * (size + 1), 0
        for at, (piece, length) in self.automaton.iter(word):
            if reached <= at:
                before = last[at + 1 - length]
                known = follows.get(before << 32 | piece)
                if known is None:
                    known = follows[before << 32 | piece] = self._stay_apart(texts[before], texts[piece])
                if known:
                    reached = at + 1
                    last[reached] = piece
        ids, end = [], size
        while end:
            piece = last[end]
            if piece != START:
                ids.append(piece)
                end -= len(texts[piece])
            else:
                end -= 1
                ids.extend([self.vocabulary.byte_ids[b] for b in reversed(word[end].encode())])
        ids.reverse()
        return ids

    def __missing__(self, word: str) -> list[int]:
        ids = self.encode(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")


def encode_text(encoder: WordEncoder, text: str) -> list[int]:
    """All ids of a text, the end id last."""
    words = WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else ()
    return [*chain.from_iterable(map(encoder.__getitem__, words)), encoder.vocabulary.end_id]


def piece_bytes(vocabulary: Vocabulary) -> np.ndarray:
    """The bytes that each id stands for; control ids stand for none."""
    table = np.full(vocabulary.size, b"", dtype=object)
    for piece, i in vocabulary.pieces.items():
        table[i] = piece.replace(SPACE, " ").encode()
    for value, i in enumerate(vocabulary.byte_ids):
        table[i] = bytes([value])
    return table


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add the ids of each whole text, the end id last."""

    def make():
        encoder = WordEncoder(vocabulary)

        def run(batch):
            offsets, values = [0], []
            for text in batch.column(text_col):
                ids = encode_text(encoder, text.as_py() or "")
                values.append(np.array(ids, np.int32))
                offsets.append(offsets[-1] + len(ids))
            flat = np.concatenate(values) if values else np.array([], np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))

        return run

    return add_column(docs, ids_col, ArrayType(IntegerType()), make)


def decode(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; bytes that are no UTF-8 become U+FFFD."""

    def make():
        table = piece_bytes(vocabulary)

        def run(batch):
            column = batch.column(ids_col)
            ids, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            texts = []
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                text = b"".join(table[ids[start:end]])
                texts.append((text[1:] if text[:1] == b" " else text).decode("utf-8", "replace"))
            return pa.array(texts, pa.string())

        return run

    return add_column(docs, text_col, StringType(), make)


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of the ids of every document and of the text they decode to.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR``
    names, unless a path is given.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encoding_digests(docs, model_path)


def encoding_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each document."""
    vocabulary = job_vocabulary(model_path)
    encoded = encode(docs.select("doc_id", whole_text("text").alias("text")), vocabulary)
    return add_digests(encoded.drop("text"), vocabulary).drop("piece_ids")


def encoded_corpus(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """The documents with all their columns, their ``piece_ids`` and the digests of these."""
    vocabulary = job_vocabulary(model_path)
    return add_digests(encode(docs, vocabulary), vocabulary)


def job_vocabulary(model_path: str | None) -> Vocabulary:
    return Vocabulary.from_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def add_digests(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens, ids_sha256, decoded_sha256`` to documents with ``piece_ids``."""
    # The decoded text takes the place of its digest, so it needs no column name of its own.
    return decode(encoded, vocabulary, text_col="decoded_sha256").select(
        *(F.col(f"`{c}`") for c in encoded.columns if c not in DIGESTS),
        F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_sha256", 256).alias("decoded_sha256"),
    )
