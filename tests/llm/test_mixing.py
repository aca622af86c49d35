import re

import pytest

from pyspark.sql import functions as F

from grimoire.llm.mixing import key_range, mix_sources, mixed_documents
from grimoire.llm.tables import drawn


def expected_targets(sizes, share=1.5, most=2.0):
    """Reshares what exceeds the largest targets until nothing does."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weights = {x: (5, 2, 1)[i % 3] for i, x in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        total = sum(weights[x] for x in free)
        above = {x for x in free if left * weights[x] / total >= most * sizes[x]}
        if not above:
            return target | {x: left * weights[x] / total for x in free}
        target |= {x: most * sizes[x] for x in above}
        left -= sum(most * sizes[x] for x in above)
        free -= above
    return target


def test_takes_near_targets(corpus, texts):
    sources = ["b", "B", "a", None, "é", "a", "a", "zz"]
    rows = [(d, t, None, sources[d % 8]) for d, t in texts * 1]
    mix = mix_sources(corpus(rows)).collect()
    sizes, taken = {}, {}
    words = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in texts}
    for row in mix:
        assert row["size"] == words[row["doc_id"]]
        assert 0 <= row["taken"] <= 2 * row["size"]
        sizes[row["source"]] = sizes.get(row["source"], 0) + row["size"]
        taken[row["source"]] = taken.get(row["source"], 0) + row["taken"]
    targets = expected_targets(sizes)
    assert len(mix) == len(texts)
    for row in mix:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 75, source
    again = mix_sources(corpus(rows[::-1]).repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_documents_appear_as_often_as_taken(corpus, texts):
    docs = corpus([(d, t, None, "ab"[d % 2]) for d, t in texts])
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect()}
    rows = [r["doc_id"] for r in mixed_documents(docs).collect()]
    assert {d: rows.count(d) for d in copies} == copies


@pytest.mark.parametrize("quality", [0.05, 0.2, 1.0])
def test_no_range_of_keys_is_crowded(spark, quality):
    keys = spark.range(50_000).select((-F.log(drawn("id", seed=1)) / quality).alias("key"))
    ranges = keys.groupBy(key_range(F.col("key")).alias("range")).agg(F.count("key").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    found = ranges.orderBy("range").collect()
    assert max(r["n"] for r in found) < 0.002 * 50_000
    assert all(a["high"] < b["low"] for a, b in zip(found, found[1:], strict=False))


def test_no_words_and_no_rows(corpus):
    assert [r["taken"] for r in mix_sources(corpus([(1, None), (1, ""), (None, " ")])).collect()] == [0, 0, 0]
    assert mix_sources(corpus([])).count() == 0
