import hashlib
import re

import numpy as np
import pytest

from grimoire.llm import repeats
from grimoire.llm.repeated_passages import remove_repeated_passages
from grimoire.llm.repeated_strings import remove_repeated_strings


def positions(sequences, length):
    where = {}
    for doc_id, symbols in sequences:
        for i in range(len(symbols) - length + 1):
            where.setdefault(tuple(symbols[i : i + length]), []).append((doc_id, i))
    return where


@pytest.fixture(params=[0.001, 0.2, 1.0], ids=["all split", "some split", "none split"])
def hot_share(request, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_SHARE", request.param)


@pytest.mark.usefixtures("hot_share")
@pytest.mark.parametrize("length", [5, 20])
def test_passages_match_comparing_all_windows(corpus, texts, length):
    words = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in texts]
    where = positions(words, length)
    expected = {}
    for d, own in words:
        again = [i for i in range(len(own) - length + 1) if min(where[tuple(own[i : i + length])]) < (d, i)]
        gone = {i + k for i in again for k in range(length)}
        expected[d] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    found = {r["doc_id"]: tuple(r)[1:] for r in remove_repeated_passages(corpus(texts), length).collect()}
    assert found == expected


@pytest.mark.usefixtures("hot_share")
@pytest.mark.parametrize("length", [12, 200])
def test_strings_match_comparing_all_windows(corpus, texts, length):
    data = [(d, (t or "").encode()) for d, t in texts]
    where = positions(data, length)
    expected = {}
    for d, own in data:
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if len(where[tuple(own[i : i + length])]) > 1:
                gone[i : i + length] = [True] * length
        spans = sum(x and not (i and gone[i - 1]) for i, x in enumerate(gone))
        kept = bytes(x for x, y in zip(own, gone, strict=True) if not y)
        expected[d] = (len(own), sum(gone), spans, hashlib.sha256(kept).digest())
    found = remove_repeated_strings(corpus(texts), length).collect()
    assert {r["doc_id"]: (*tuple(r)[1:4], hashlib.sha256(r["kept"]).digest()) for r in found} == expected


def test_windows_with_equal_hashes_are_told_apart(corpus, texts, monkeypatch):
    strong = repeats.StringHashes

    class Colliding(strong):
        """Gives every window one of 16 hashes, but leaves the second hash as it is."""

        def __init__(self, values, base=repeats._BASE):
            super().__init__(values, base)
            self.kept = np.uint64(15 if base == repeats._BASE else 2**64 - 1)

        def of(self, starts, ends):
            return super().of(starts, ends) & self.kept

    rows = corpus(texts)
    expected = sorted(map(tuple, remove_repeated_passages(rows, 5).collect()))
    expected_strings = sorted(map(tuple, remove_repeated_strings(rows, 12).collect()))
    monkeypatch.setattr(repeats, "StringHashes", Colliding)
    assert sorted(map(tuple, remove_repeated_passages(rows, 5).collect())) == expected
    assert sorted(map(tuple, remove_repeated_strings(rows, 12).collect())) == expected_strings


def test_rows_that_repeat_an_id_and_rows_without_one(corpus):
    text = " ".join(map(str, range(30)))
    passages = remove_repeated_passages(corpus([(1, text), (1, text), (None, None), (2, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert remove_repeated_passages(corpus([])).count() == 0
    assert remove_repeated_strings(corpus([])).count() == 0


@pytest.mark.usefixtures("hot_share")
@pytest.mark.parametrize("doc_id", [None, 7])
def test_different_texts_that_share_an_id_or_have_none(corpus, doc_id):
    shared, own = (" ".join(map(str, range(a, a + 30))) for a in (100, 500))
    long = " ".join(map(str, range(1000, 1400))) + " " + shared
    rows = corpus([(doc_id, long), (doc_id, own), (9, shared)])
    passages = remove_repeated_passages(rows).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in passages) == [(doc_id or 0, 30, 0), (doc_id or 0, 430, 0), (9, 30, 30)]
    strings = remove_repeated_strings(rows, 100).collect()
    assert sorted((r["n_bytes"], r["n_removed"]) for r in strings) == sorted([(len(long), len(shared)), (len(own), 0), (len(shared), len(shared))])
