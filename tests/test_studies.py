"""Studies whose answers are compared with trying everything."""

import datetime as dt
import itertools
import json
import hashlib
import lzma

import pytest

from cards import entries_df, entry, playable_face
from grimoire.operators import insights, scope


@pytest.mark.parametrize("k", [1, 3, 7])
def test_eras_have_the_least_deviation_of_all_splits(spark, k):
    scores = {1993: [3, 4], 1994: [5], 1996: [40, 42, 39], 1999: [41], 2000: [7, 9], 2001: [8], 2010: [100, 0], 2011: [50], 2020: [52]}
    rows = [(y, s) for y, values in scores.items() for s in values] + [(None, 10**6)]
    design = spark.createDataFrame(rows, "first_printing_year bigint, design_complexity_score bigint")
    found = insights.complexity_eras(design, k).orderBy("era").collect()

    def deviation(values):
        return sum((x - sum(values) / len(values)) ** 2 for x in values)

    years, least = sorted(scores), float("inf")
    for cuts in itertools.combinations(range(1, len(years)), k - 1):
        parts = [years[a:b] for a, b in zip((0, *cuts), (*cuts, len(years)))]
        least = min(least, sum(deviation([s for y in part for s in scores[y]]) for part in parts))
    assert sum(r["deviation"] for r in found) == pytest.approx(least)
    assert [r["era"] for r in found] == list(range(1, k + 1))
    for row in found:
        values = [s for y, v in scores.items() if row["first_year"] <= y <= row["last_year"] for s in v]
        assert (row["card_count"], row["avg_complexity"]) == (len(values), pytest.approx(sum(values) / len(values)))
        assert row["deviation"] == pytest.approx(deviation(values))


def test_eras_of_few_or_no_years(spark):
    schema = "first_printing_year bigint, design_complexity_score bigint"
    assert insights.complexity_eras(spark.createDataFrame([(2000, 1), (2004, 2)], schema)).count() == 2
    assert insights.complexity_eras(spark.createDataFrame([(None, 1)], schema)).count() == 0


@pytest.mark.parametrize("least", [2, 3, 500])
def test_mechanic_sets_equal_plain_counting(spark, least):
    held = {f"c{i}": {m for j, m in enumerate(["Fly", "fly", "Ward", "Haste", "Reach"]) if (i * 7 + 3) >> j & 1} for i in range(40)}
    keywords = spark.createDataFrame([(c, m) for c, ms in held.items() for m in ms] * 2, "card_id string, keyword string")
    cards = spark.createDataFrame([(c,) for c in [*held, "none", "c1"]], "id string")
    expected, n = {}, len(held) + 1
    names = sorted(set().union(*held.values()))
    for size in range(3, len(names) + 1):
        for group in itertools.combinations(names, size):
            together = sum(set(group) <= ms for ms in held.values())
            if together >= least:
                chance = 1.0
                for m in group:
                    chance *= sum(m in ms for ms in held.values()) / n
                expected[group] = (size, together, pytest.approx(together / n / chance))
    found = insights.mechanic_sets(keywords, cards, least).collect()
    assert {tuple(r["mechanics"]): (r["mechanic_count"], r["cards_with_all"], r["lift"]) for r in found} == expected


def test_rule_overlap_takes_other_rules(spark):
    rows = [entry("a", [playable_face(layout="normal")]), entry("b", [playable_face(layout="saga")]), entry("c", None)]
    rules = {"saga": lambda faces: scope.has_excluded_layout(faces, ["saga"]), "funny": scope.is_funny}
    found = {(r["saga"], r["funny"]): r["card_count"] for r in scope.rule_overlap(entries_df(spark, rows), rules).collect()}
    assert found == {(False, False): 2, (True, False): 1, (False, True): 0, (True, True): 0}


def release(day, values, damaged=False):
    """A made-up release whose cards have the given mana values, with its sidecar."""
    cards = {f"card {i}": [{"manaValue": v, "text": "a b" * i, "rulings": [], "printings": ["A"]}] for i, v in enumerate(values)}
    content = lzma.compress(json.dumps({"data": cards}).encode())
    path, digest = f"file:/r/{day}.json.xz", hashlib.sha256(content).hexdigest()
    landed = dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    return (path, landed, len(content), content), (f"{path}.sha256", "0" * 64 if damaged else digest)
