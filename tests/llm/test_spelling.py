"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random

import pytest

from panelcast.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    found, forms = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        found[word] = (n, len(others), forms[word], counts[best] if forms[word] else None)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (*found[word], root)
    return found


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    draw = random.Random(2)
    found = {"".join(draw.choice("abé") for _ in range(draw.randint(6, 9))): draw.choice([5, 6, 30, 40, 1_000]) for _ in range(500)}
    chain = {"letters": 5 * 25**3, "lettters": 5 * 25**2, "letttters": 125, "lettttters": 25, "letttttters": 5, "lonely": 7, "a" * 300: 9, "a" * 299: 50}
    return found | chain


@pytest.mark.parametrize("shard", [40, spelling.SHARD])
def test_variants_equal_those_of_all_pairs(spark, counts, shard, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD", shard)
    words = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n bigint, form string").repartition(3)
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(words).collect()}
    assert found == brute_force(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Straße STRASSE straße-2", "x" * 6 + " tiny " + "É" * 6 + "ÉÉÉÉÉé", "xxxxxx " * 3_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {tuple(r) for r in spelling.word_counts(docs, min_count=1).collect()} == {
        ("straße", 2),
        ("strasse", 1),
        ("xxxxxx", 3_001),
        ("É" * 11 + "é", 1),
    }
    assert {r.word for r in spelling.word_counts(docs).collect()} == {"xxxxxx"}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
