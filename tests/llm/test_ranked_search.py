import math
import random
import re
from collections import Counter

import pytest

from grimoire.llm.ranked_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    counted = [(d, Counter(terms(t))) for d, t in docs]
    counted = [(d, c) for d, c in counted if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    held = Counter(x for _, c in counted for x in c)
    result = []
    for item, text in queries:
        scores = []
        for doc_id, count in counted:
            m = 75 + 25 * count.total() * n // total
            score = 0
            for x in terms(text):
                if tf := count[x]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[x] + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("group", [3, 1000])
def test_equals_scoring_every_document(spark, corpus, texts, group):
    draw = random.Random(8)
    words = terms(" ".join(t or "" for _, t in texts))
    more = [(1000 + i, " ".join(draw.choices(words, k=draw.randint(1, 40)))) for i in range(300)]
    docs = texts + more + [(5000, more[0][1]), (-4, more[0][1]), (5001, "É É é 9a_b")]
    queries = [(i, " ".join(draw.choices(words, k=n))) for i, n in enumerate([1, 3, 8, 30, 150])]
    queries += [(10, None), (11, "é, É! 9A"), (12, "nowhere"), (13, more[0][1]), (13, more[0][1])]
    table = spark.createDataFrame(queries, "item_id long, text string")
    for k in (1, 20):
        found = [tuple(r) for r in ranked_search(corpus(docs).repartition(3), table, k, group).collect()]
        assert sorted(found) == brute_force(docs, dict(queries).items(), k)


def test_no_rows_null_ids_and_clashing_columns(spark, corpus):
    queries = spark.createDataFrame([(None, "one two")], "item_id long, text string")
    assert ranked_search(corpus([]), queries).count() == 0
    assert ranked_search(corpus([(1, "one")]), queries.limit(0)).count() == 0
    docs = corpus([(None, "One."), (3, "one"), (4, "three")]).selectExpr("*", "1 as terms", "2 as score", "3 as item_id")
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in ranked_search(docs, queries).orderBy("rank").collect()] == [(None, 1, None), (None, 2, 3)]
