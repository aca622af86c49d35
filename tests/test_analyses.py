"""Analyses checked against brute-force answers or accuracy bounds."""

import math

import pytest

from cards import sets_df
from grimoire.operators import insights
from grimoire.plans import warehouse_queries as wq
from grimoire.plans.warehouse import Warehouse


def brute_force_roots(rows):
    parents = {}
    codes = {r[0] for r in rows}
    for code, parent, *_ in rows:
        if parent is not None:
            parents[code] = min(parents.get(code, parent), parent)
    out = {}
    for code in codes:
        seen, cur, depth = {code}, code, 0
        while cur in parents and parents[cur] in codes:
            cur = parents[cur]
            depth += 1
            if cur in seen:
                out[code] = (None, None, True)
                break
            seen.add(cur)
        else:
            out[code] = (cur, depth, False)
    return out


def test_set_hierarchy_matches_brute_force(spark):
    rows = [
        ("A", None), ("B", "A"), ("C", "B"), ("D", "C"), ("E", "D"), ("F", "E"), ("G", "F"),
        ("X", "Y"), ("Y", "X"), ("Z", "X"),  # a cycle and a chain into it
        ("S", "S"),  # its own parent
        ("M", "MISSING"),  # parent outside the table
        ("P", "B"), ("P", "A"),  # rows disagree: smallest parent wins
    ]
    full = [(c, p, c, "2000-01-01", None, "expansion", 1, None) for c, p in rows]
    got = {r["code"]: (r["root_code"], r["depth"], r["in_cycle"])
           for r in insights.set_hierarchy_roots(sets_df(spark, full)).collect()}
    assert got == brute_force_roots(rows)


@pytest.fixture(scope="module")
def sf01_warehouse(spark, sf001):
    return Warehouse.from_folder(spark, sf001)


def test_approx_mechanic_cards_within_five_percent(spark, sf01_warehouse):
    mech = sf01_warehouse.mechanics
    exact = {(r["mechanic"], r["color_category"]): r["n"] for r in
             mech.selectExpr("mechanic", "color_category", "card_id").distinct()
             .groupBy("mechanic", "color_category").count().withColumnRenamed("count", "n").collect()}
    est = {(r["mechanic"], r["color_category"]): r["estimated_cards"]
           for r in insights.approx_mechanic_cards(mech).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_token_quantiles_within_rank_error(spark, sf01_warehouse):
    design = sf01_warehouse.design
    from grimoire.functions import release_period
    from pyspark.sql import functions as F

    tokens = {}
    for r in design.select(release_period(F.col("first_printing_year")).alias("p"), "text_tokens").collect():
        tokens.setdefault(r["p"], []).append(r["text_tokens"])
    for r in insights.approx_text_token_quantiles(design).collect():
        values = sorted(tokens[r["release_period"]])
        n = len(values)
        for q, got in ((0.5, r["p50_tokens"]), (0.9, r["p90_tokens"]), (0.99, r["p99_tokens"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (q, got)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_classifier_beats_nothing_and_reports_held_out_accuracy(spark, sf001):
    rows = wq.card_color_classifier(spark, sf001).collect()
    assert {r["color_category"] for r in rows} <= {"Colorless", "Monocolored", "Multicolored", "Unknown"}
    for r in rows:
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["recall"] <= 1
    assert sum(r["test_cards"] for r in rows) > 0


def test_clusters_cover_every_profiled_set(spark, sf001):
    clusters = wq.set_design_clusters(spark, sf001)
    profile = Warehouse.from_folder(spark, sf001).set_profile
    assert clusters.count() == profile.count()
    assert all(r["distance_to_center"] is not None and not math.isnan(r["distance_to_center"]) for r in clusters.collect())


def test_complexity_drivers(spark):
    flags = ("creature", "artifact", "enchantment", "instant", "sorcery", "planeswalker", "land")
    rows = [(1994, 10, "creature"), (1995, 20, "land"), (2000, 40, "creature"), (2000, 20, "none"), (1999, 30, "creature"), (2000, 30, "land")]
    design = spark.createDataFrame(
        [(y, s, *(f == kind for f in flags)) for y, s, kind in rows],
        "first_printing_year bigint, design_complexity_score bigint, " + ", ".join(f"is_{f} boolean" for f in flags),
    )
    found = {(r["release_period"], r["card_category"]): r for r in insights.complexity_drivers(design).collect()}
    assert len(found) == 6
    assert found[("1993-1995", "other")]["card_count"] == 0 and found[("1993-1995", "creature")]["contribution"] == 0
    later = [r["contribution"] for (p, _), r in found.items() if p == "1996-2000"]
    assert abs(sum(later) - (30 - 15)) < 1e-9
    # Half the cards, 20 above the first mean of 15; before, half the cards, 5 below it.
    assert abs(found[("1996-2000", "creature")]["contribution"] - (0.5 * 20 + 0.5 * 5)) < 1e-9


def test_set_reprint_profile(spark):
    cards = spark.createDataFrame(
        [(["A", "B", "B"], "A", 10, 1), (["B"], "B", 4, None), (["X"], None, 1, 1), (None, None, 1, 1)],
        "printings array<string>, first_printing_set string, text_tokens bigint, rulings_count bigint",
    )
    sets = spark.sql("SELECT * FROM VALUES ('A', DATE'2000-01-01'), ('B', DATE'2001-01-01'), ('X', NULL) AS t(id, release_date)")
    found = {r["set_id"]: tuple(r)[2:] for r in insights.set_reprint_profile(cards, sets).collect()}
    assert found == {"A": (1, 0, 0.0, 20.0, None), "B": (1, 1, 0.5, 4.0, 20.0)}
