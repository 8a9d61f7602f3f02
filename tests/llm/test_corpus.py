"""Corpus operators against plain brute-force versions, on small texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import chat, exact_dedup, lm_scoring, mixing, near_dedup, pieces, quality, repeats, sharding, vector_search

DOCS = "doc_id bigint, text string, source string, size int, component string"
WORDS = ["the", "quick", "brown", "fox", "jumps", "über", "lazy", "dogs", "12", "$$$"]


def passage(seed: int, length: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(length))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Odd and ordinary texts: null, empty, blank, short, long, copies, near copies, shared passages."""
    base, shared = passage(1, 300), passage(2, 40)
    near = base.split()
    near[150] = "other"
    found = [None, "", " \t\n", "a", "A", "a b c", base, base, base.replace(" ", "  "), " ".join(near), base.upper()]
    found += [passage(10 + i, 30) + "\n" + shared + "\n" + passage(50 + i, 20) for i in range(6)]
    found += ["-" * 700, "ab" * 400, passage(3, 9_000), "x\x1c\x85\xa0y z", "▁ 漢字 🙂 <s> ﬁ"]
    return dict(enumerate(found, 5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those of results."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 1, "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(docs, nothing, texts):
    import re

    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    found = by_id(exact_dedup.copy_groups(docs))
    for body, ids in groups.items():
        for i in ids:
            assert found[i][1:] == (min(ids), len(ids), i == min(ids), hashlib.sha256(body.encode()).hexdigest())
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(ids) for ids in groups.values()}
    assert exact_dedup.copy_groups(nothing).count() == 0


def test_exact_copies_match_sql(spark, sf001):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    expected = sorted(con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, sf001).collect())) == expected


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [2, 2_048])
def test_near_duplicates(docs, nothing, texts, block):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = by_id(near_dedup.near_duplicates(docs, 85, block=block))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()
    }
    if block == 2:
        assert near_dedup.near_duplicates(nothing, 85).count() == 0


def test_pairs_are_given_up_only_when_hopeless():
    needed = near_dedup.needed_matches(80)
    assert needed == sorted(needed) and needed[-1] < 0.8 * near_dedup.HASHES


@pytest.mark.parametrize("block", [2, 8_192])
def test_repeated_passages(docs, nothing, texts, block):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            gone[at : at + 100] |= window in seen
            seen.add(window)
        expected[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    found = by_id(repeats.repeated_passages(docs, block=block))
    assert {i: bytes(r.kept) for i, r in found.items()} == expected
    if block == 2:
        assert repeats.repeated_passages(nothing).count() == 0


def test_maximal_repeats_have_all_occurrences():
    core = passage(7, 30).encode()
    found = list(repeats.maximal_repeats([b"x" + core + b"1", b"y" + core + b"2", b"y" + core + b"3"], [2, 2, 2]))
    assert sorted((length, sorted(members)) for length, members in found) == [
        (len(core), [(0, 1), (1, 1), (2, 1)]),
        (len(core) + 1, [(1, 0), (2, 0)]),
    ]


def test_pieces_equal_those_of_the_library(docs, nothing, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Vocabulary.from_model(path)
    found = by_id(pieces.decode(pieces.encode(docs, vocabulary), vocabulary))
    for i, t in texts.items():
        ids = [*library.encode(t or ""), library.eos_id()]
        assert found[i].piece_ids == ids and found[i].decoded == library.decode(ids)
    assert pieces.encode(nothing, vocabulary).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, docs, nothing):
    many = spark.range(3_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 97 + 1).cast("int")).alias("text"))
    many = many.withColumn("text", F.when(F.col("doc_id") < 1_000, F.lit("copy " * 40)).otherwise(F.concat("text", F.col("doc_id").cast("string"))))
    rows = sharding.balanced_shards(many, 8).collect()
    shards = {s: [r for r in rows if r.shard == s] for s in range(8)}
    assert len(rows) == 3_000 and all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    copies = {r.shard for r in rows if r.doc_id < 1_000}
    others = [sum(r.size for r in s) for n, s in shards.items() if n not in copies]
    assert len(copies) == 1 and len(others) == 7 and max(others) < 1.1 * min(others)
    assert sharding.balanced_shards(docs, 4).count() == docs.count()
    assert sharding.balanced_shards(nothing, 4).count() == 0


def test_mixture_meets_its_targets(spark, docs, nothing):
    sizes = spark.createDataFrame([("a", 100), ("b", 1_000), ("c", 1_000), (None, 0)], "source string, source_size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 300.0, "b": 1_200.0, "c": 600.0, None: 0.0})
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    taken = mixing.copies_to_take(many).groupBy("target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most"))
    assert all(abs(r.taken / r.target - 1) < 0.05 and r.most <= 3 for r in taken.collect())
    mixed = mixing.mix(docs)
    expected = {r.doc_id: r.copies for r in mixing.copies_to_take(docs).collect() if r.copies}
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == expected
    assert mixing.mix(nothing).count() == 0


def test_quality_scores_tell_held_out_texts_apart(spark, docs, nothing, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.scored_documents(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    weights = quality.quality_weights(spark, sf001)
    assert all(0 <= r.score <= 1 for r in quality.score(docs, weights).collect())
    assert quality.keep_good(docs, weights, 0.0).columns == docs.columns
    assert quality.score(nothing, weights).count() == 0
    assert len(quality.fit(nothing.withColumn("label", F.lit(1)))) == quality.WEIGHTS + 1


def test_language_model_prefers_familiar_text(docs, nothing):
    rows = by_id(lm_scoring.backoff_scores(docs))
    assert rows[5].log_score is None and rows[5].n_words == 0
    assert rows[11].per_word > rows[24].per_word  # a text with copies, and a long one without
    assert lm_scoring.backoff_scores(nothing).count() == 0


def test_language_model_misses_longer_sequences(spark):
    # The last text has only pairs that others have, but in an order that none has.
    lines = ["a b c d", "a b c d", "x b c y", "x b c y", "a b c y"]
    rows = by_id(lm_scoring.backoff_scores(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")))
    pairs = by_id(lm_scoring.backoff_scores(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string"), 2))
    assert rows[4].log_score < pairs[4].log_score and rows[0].log_score > rows[4].log_score


def test_backoff_scores_by_hand():
    # Two words seen 6 and 4 times in all, the pair three times; the text holds the pair once.
    text = np.array([1, 2], np.uint64)
    grams = np.concatenate([lm_scoring.ngrams(text, 1), lm_scoring.ngrams(text, 2)])
    order = np.argsort(grams)
    found = lm_scoring.log_score(text, 10, grams[order], np.array([6, 4, 3])[order], 2)
    assert found == pytest.approx(np.log10(5 / 8) + np.log10(2 / 5))


@pytest.mark.parametrize("order", [1, 2, 3, 5])
@pytest.mark.parametrize("block_bytes", [lm_scoring.BLOCK_BYTES, 20_000])
def test_backoff_scores_equal_plain_counting(docs, texts, order, block_bytes, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", block_bytes)
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    grams = {i: Counter(tuple(w[at : at + n]) for n in range(1, order + 1) for at in range(len(w) - n + 1)) for i, w in words.items()}
    everywhere, total = sum(grams.values(), Counter()), sum(map(len, words.values()))

    def score(doc: int, gram: tuple) -> float:
        others = lambda g: everywhere[g] - grams[doc][g]
        if len(gram) == 1:
            return max(others(gram), 1) / (total - len(words[doc]))
        return others(gram) / others(gram[:-1]) if others(gram) else lm_scoring.BACKOFF * score(doc, gram[1:])

    rows = by_id(lm_scoring.backoff_scores(docs, order))
    assert rows.keys() == words.keys()
    for doc, w in words.items():
        expected = sum(np.log10(score(doc, tuple(w[max(at - order + 1, 0) : at + 1]))) for at in range(len(w)))
        assert rows[doc].n_words == len(w)
        assert (rows[doc].log_score or 0) == pytest.approx(expected)


def test_counted_ngrams_travel_in_a_few_bytes(texts):
    held = [t or "" for t in texts.values()]
    words, sizes = lm_scoring.split_words(held)
    assert sizes.tolist() == [len(t.encode().split()) for t in held]
    assert len(np.unique(words)) == len({w for t in held for w in t.encode().split()})
    draw = np.random.default_rng(5).integers(0, 2**63, 300_000, dtype=np.uint64)
    grams, counts = lm_scoring.Texts(draw, np.array([100_000, 0, 200_000])).counts(3)
    rows = lm_scoring.counted_rows(7, len(draw), 4, 12, grams, counts).to_pylist()
    assert np.array_equal(np.concatenate([np.cumsum(lm_scoring.unpack(r["grams"], r["size"])) for r in rows]), grams)
    assert sum(len(r["grams"]) + len(r["counts"]) for r in rows) < 5 * len(grams)


def legal(roles: list[str]) -> bool:
    rest = roles[1:] if roles[0] == "system" else roles
    return len(rest) % 2 == 0 and rest == ["user", "assistant"] * (len(rest) // 2) and bool(rest)


def test_chats_become_legal_and_render_all_texts(spark):
    # Turns made up for the test, one conversation longer than a task's share.
    draw = random.Random(4)
    given = {c: [draw.choice(["system", "user", "assistant", "User", "tool", None]) for _ in range(n)] for c, n in enumerate([1, 2, 3, 9, 400])}
    rows = [(c, t, r, f"[{c}.{t}]") for c, roles in given.items() for t, r in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(5)
    found = sorted(chat.repaired_turns(turns).collect(), key=lambda r: (r.conv_id, r.turn))
    for c, roles in given.items():
        text = "".join(r.piece for r in found if r.conv_id == c)
        assert legal([line[2:-2] for line in text.splitlines() if line.startswith("<|") and line != "<|end|>"])
        assert [text.index(f"[{c}.{t}]") for t in range(len(roles))] == sorted(text.index(f"[{c}.{t}]") for t in range(len(roles)))
        assert [r.role for r in found if r.conv_id == c] == [chat.ROLES[r] for r in chat.repair([chat.role_number(r) for r in roles])]
    assert chat.repaired_turns(turns.limit(0)).count() == 0


def test_chats_with_repeated_turn_numbers_render_alike_however_split(spark):
    # Turns made up for the test; most share their number with others or have none.
    draw = random.Random(8)
    rows = [(c, draw.choice([None, 1, 1, 2]), draw.choice(["system", "user", "assistant", None]), f"[{c}.{n}]") for c, size in enumerate([1, 5, 300, 7]) for n in range(size)]
    rows += [(None, 1, "user", None)] * 50
    results = []
    for parts in (1, 3, 7):
        draw.shuffle(rows)
        turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(parts)
        results.append(sorted(map(tuple, chat.repaired_turns(turns).select(F.coalesce("conv_id", F.lit(-1)), "position", "turn", "given_role", "role", "change", "piece").collect()), key=lambda r: r[:2]))
    assert results[0] == results[1] == results[2]
    for c, size in enumerate([1, 5, 300, 7, 50]):
        found = [r for r in results[0] if r[0] == (c if c < 4 else -1)]
        assert [r[1] for r in found] == list(range(size))
        assert [r[2] or 0 for r in found] == sorted(r[2] or 0 for r in found)
        text = "".join(r[-1] for r in found)
        assert legal([line[2:-2] for line in text.splitlines() if line.startswith("<|") and line != "<|end|>"])
        assert c == 4 or all(f"[{c}.{n}]" in text for n in range(size))


def test_nearest_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = np.round(draw.normal(size=(600, 8)), 3)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [1.0, None]), (1_000, [float("nan")] * 8), (1_050, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    whole = np.floor(256 * vectors.astype(np.float32).astype(np.float64))
    expected = set()
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        expected |= {(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)}
    assert set(map(tuple, vector_search.top_k(df, df.where("vec_id % 50 = 0"), 5).collect())) == expected
    assert vector_search.top_k(df.limit(0), df, 5).count() == 0
    assert vector_search.top_k(df.where("vec_id < 3"), df.where("vec_id = 0"), 5).count() == 2


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    import corpus_pipeline

    kept = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001).cache()
        assert kept.columns == columns, name
        assert kept.count() > 500, name
    assert corpus_pipeline.STAGES[-1][1](spark, kept, sf001).count() == kept.count()


def test_pipeline_delivers_the_ids_of_every_text(spark, docs, texts):
    import corpus_pipeline
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert encoded.columns == [*docs.columns, "piece_ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    found, digests = by_id(encoded), by_id(pieces.encoding_digests(docs))
    for i, t in texts.items():
        assert found[i].text == t and found[i].piece_ids == [*library.encode(t or ""), library.eos_id()]
        assert found[i][-3:] == digests[i][1:]
