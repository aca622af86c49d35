import hashlib

from pyspark.sql import functions as F

from grimoire.llm.spot_signatures import edited_likeness, signatures, with_next


def sets(text):
    return {text[i : i + 16] for i in range(0, len(text), 16)}


def test_chains_follow_common_words(spark):
    df = spark.createDataFrame([("Red fox; the  Quick, of brown dog and cat",)], "text string")
    chains = ["red fox", "quick brown", "brown dog", "cat"]
    expected = df.select(*[F.xxhash64(F.lit(c)) for c in chains]).first()
    assert df.select(signatures(F.col("text"))).first()[0] == sorted(expected)


def test_long_runs_of_common_words(spark):
    df = spark.createDataFrame([("the " * 100_000 + "red fox",), ("word " * 100_000,)], "text string")
    assert [len(r[0]) for r in df.select(signatures(F.col("text"))).collect()] == [1, 1]


def test_next_document_follows(corpus, texts):
    rows = [*texts, (None, "first of all")]
    ids = [None, *sorted(d for d, _ in texts)]
    for size in (7, 5000):
        found = with_next(corpus(rows), ["doc_id"], range_rows=size).collect()
        assert {r["doc_id"]: r["next_doc_id"] for r in found} == dict(zip(ids, ids[1:] + ids[:1], strict=True))
        assert len(found) == len(rows)


def test_edit_and_likeness(corpus, texts):
    found = {r["doc_id"]: r for r in edited_likeness(corpus(texts)).collect()}
    clean = [t or "" for _, t in texts]
    for (doc_id, _), text, after in zip(texts, clean, clean[1:] + clean[:1], strict=True):
        row, cut = found[doc_id], len(text) // 4
        assert row["n_chars"] == len(text)
        edited = text[: len(text) - cut] + after[:cut]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        one, other = sets(row["fingerprint"]), sets(row["edited_fingerprint"])
        assert abs(row["near_edited"] - (len(one & other) / len(one | other) if one | other else 1)) < 1e-9
        if text == after:
            assert row["near_next"] == 1
    same = [found[d]["fingerprint"] for d, t in texts if t == clean[3]]
    assert len(same) == 6 and len(set(same)) == 1


def test_one_and_no_document(corpus):
    assert [r["near_next"] for r in edited_likeness(corpus([(1, "one of many")])).collect()] == [1.0]
    assert edited_likeness(corpus([])).count() == 0
