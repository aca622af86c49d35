import random
import re

import pytest
import xxhash

from grimoire.llm.components import connected_components
from grimoire.llm.simhash import fingerprint, fingerprint_links, near_duplicates, remove_near_duplicates


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(fingerprints, distance):
    root = dict(fingerprints)
    root = {d: d for d in root}
    for a, x in fingerprints.items():
        for b, y in fingerprints.items():
            if (x ^ y).bit_count() <= distance and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return root


def test_matches_comparing_all_pairs(corpus, texts):
    expected = {d: slow_fingerprint(t) for d, t in texts}
    roots = slow_components(expected, 2)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(corpus(texts)).collect()}
    assert found == {d: (f"{x:016x}", roots[d]) for d, x in expected.items()}


@pytest.mark.parametrize("distance", [1, 2])
def test_links_keep_components(spark, distance):
    draw = random.Random(distance)
    values = {draw.getrandbits(64) for _ in range(20)}
    for _ in range(150):
        value = draw.choice(sorted(values))
        for _ in range(draw.randint(1, 3)):
            value ^= 1 << draw.randrange(64)
        values.add(value)
    signed = {x - (1 << 64) * (x >> 63): x for x in values}
    roots = slow_components(signed, distance)
    links = fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), distance)
    found = {x: x for x in signed} | {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == roots


def test_long_path_is_one_component(spark):
    links = spark.range(200).selectExpr("(id * 37) % 201 as a", "((id + 1) * 37) % 201 as b")
    assert {r["root"] for r in connected_components(links).collect()} == {0}


def test_keeps_one_of_each_group(corpus, texts):
    roots = slow_components({d: slow_fingerprint(t) for d, t in texts}, 2)
    kept = [r["doc_id"] for r in remove_near_duplicates(corpus(texts)).collect()]
    assert sorted(kept) == sorted(set(roots.values()))


def test_texts_that_share_an_id_are_judged_by_themselves(corpus):
    one, other, third = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, one), (2, one), (2, other), (3, other.upper()), (3, third), (None, third), (None, None), (None, "")]
    kept = remove_near_duplicates(corpus(rows)).select("doc_id", "text").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept if r["text"]) == [(1, one), (2, other), (3, third)]
    assert len(kept) == 4


def test_words_beyond_one_block():
    text = " ".join(map(str, range(70_000)))
    assert fingerprint(text) % (1 << 64) == slow_fingerprint(text)


def test_empty_table(corpus):
    assert near_duplicates(corpus([])).count() == 0
