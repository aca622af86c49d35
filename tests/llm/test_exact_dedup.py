import hashlib

import pytest

from grimoire.llm.exact_dedup import directory, exact_duplicates, remove_copies


@pytest.mark.parametrize("capacity", [3, 1_000_000])
def test_groups_equal_texts(corpus, texts, capacity):
    by_text = {}
    for doc_id, text in texts:
        by_text.setdefault(text or "", []).append(doc_id)
    expected = {
        (d, max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in by_text.items()
        for d in ids
    }
    assert set(map(tuple, exact_duplicates(corpus(texts), capacity).collect())) == expected


def test_keeps_one_row_per_text_with_all_columns(spark):
    rows = [(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (None, "b", "z"), (5, None, "n"), (4, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    assert sorted(map(tuple, remove_copies(docs).collect()), key=str) == [(2, "a", "y"), (5, None, "n"), (None, "b", "z")]


def test_directory_splits_overfull_buckets(spark):
    keys = [(k << 54,) for k in range(40)] + [(-(k << 54),) for k in range(1, 4)]
    slots = directory(spark.createDataFrame(keys, "content_key long"), capacity=8, max_depth=10).collect()
    sizes = {}
    for row in slots:
        sizes[row["bucket"]] = sizes.get(row["bucket"], 0) + 1
    assert len(slots) == 43 and max(sizes.values()) <= 8


def test_empty_table(corpus):
    assert exact_duplicates(corpus([])).count() == 0
    assert remove_copies(corpus([])).count() == 0
