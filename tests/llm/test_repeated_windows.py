"""Removal of repeated word windows against a brute-force version, on texts made up for the test."""

import random

import pytest

from panelcast.llm import repeated_windows

DOCS = "doc_id bigint, text string, hashes string, runs int"


def expected_rest(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Id, number of words and kept words of each text, by comparing windows one by one."""
    order = lambda doc: -1 if doc is None else doc
    first: dict[tuple, int] = {}
    for doc, text in texts:
        words = (text or "").encode().split()
        for at in range(len(words) - 12):
            window = tuple(words[at : at + 13])
            first[window] = min(first.get(window, order(doc)), order(doc))
    out = []
    for doc, text in texts:
        words = (text or "").encode().split()
        gone = {at + i for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < order(doc) for i in range(13)}
        out.append((doc, len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(3)
    words = lambda n: [draw.choice(["a", "b", "c", "ü", "long-word"]) + str(draw.randint(0, 40)) for _ in range(n)]
    shared, long = words(30), words(5_000)
    found = [None, "", " \t\n", "one two", " ".join(shared[:13]), " ".join(shared[:12])]
    found += [" ".join([*words(draw.randint(0, 30)), *shared[draw.randint(0, 5) :], *words(9)]) for _ in range(12)]
    found += [" ".join(long), "\t".join(long), " ".join(["same"] * 40), " ".join(["same"] * 14), "x\x1c\x85\xa0y " * 20]
    rows = list(enumerate(found, -2))
    # Repeated rows, repeated ids with other texts, and a null id.
    return [*rows, rows[9], (rows[10][0], " ".join(long[:100])), (None, " ".join(shared)), (10**15, " ".join(long[50:90]))]


@pytest.mark.parametrize("slice_size", [100, repeated_windows.SLICE])
def test_windows_of_earlier_documents_go(spark, texts, slice_size):
    draw = random.Random(slice_size)
    rows = [(i, t, "clash", 1) for i, t in texts]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = repeated_windows.without_repeated_windows(docs, slice_size=slice_size).collect()
    by_text = lambda row: (str(row[0]), row[1:])
    assert sorted([(r.doc_id, r.n_words, r.kept) for r in found], key=by_text) == sorted(expected_rest(texts), key=by_text)
    assert all(r.n_words - sum(run.end - run.start for run in r.removed) == len(r.kept.encode().split()) for r in found)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert repeated_windows.documents_without_repeated_windows(spark, str(tmp_path)).count() == 0
