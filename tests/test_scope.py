"""Scope rules on made-up cards and sets with the edge cases of the rules."""

import pytest
from pyspark.sql import functions as F

from cards import entries_df, entry, face, playable_face, sets_df
from grimoire.operators import catalog, core, scope


def classify(spark, rows):
    current = catalog.current_catalog(entries_df(spark, rows))
    return {r["card_key"]: r["exclusion_reason"] for r in scope.classify_cards(current).collect()}


def test_card_reasons(spark):
    rows = [
        entry("Funny Token", [playable_face(isFunny=True, layout="token")]),
        entry("Dungeon Back", [playable_face(), playable_face(subtypes=["DUNGEON"])]),
        entry("Modern Key", [playable_face(legalities={"Modern": "Legal"})]),
        entry("Lower Status", [playable_face(legalities={"modern": "legal"})]),
        entry("No Legalities", [playable_face(legalities=None)]),
        entry("No Faces", []),
        entry("Null Faces", None),
        entry("Only Unset", [playable_face(printings=["UNH"])]),
        entry("Unset And Other", [playable_face(printings=["UNH", "UST"])]),
        entry("Plain", [playable_face()]),
        entry("Plane Type", [playable_face(types=["plane"])]),
        entry("Host Super", [playable_face(supertypes=["Host"])]),
    ]
    assert classify(spark, rows) == {
        "Funny Token": "funny",
        "Dungeon Back": "nonstandard_type",
        "Modern Key": None,
        "Lower Status": "not_paper_playable",
        "No Legalities": "not_paper_playable",
        "No Faces": "not_paper_playable",
        "Null Faces": "not_paper_playable",
        "Only Unset": "from_unset",
        "Unset And Other": None,
        "Plain": None,
        "Plane Type": "nonstandard_type",
        "Host Super": "nonstandard_type",
    }


def test_set_reasons_and_audit(spark):
    sets = sets_df(spark, [
        ("PMEI", None, "Mailer", "1995-06-01", None, "promo", 10, True),
        ("TKX", None, "Tokens", "2015-06-01", None, "Token", 10, None),
        ("UNH", None, "Joke", "2004-06-01", None, "funny", 10, None),
        ("OLX", None, "Online", "2019-06-01", None, "expansion", 10, True),
        ("NUL", None, "Null type", "2019-06-01", None, None, 10, None),
        ("AAA", None, "Normal", "2019-06-01", None, "expansion", 10, False),
        ("AAA", None, "Normal", "2019-06-01", None, "expansion", 10, False),
    ])
    classified = scope.classify_sets(sets)
    got = sorted((r["code"], r["exclusion_reason"]) for r in classified.collect())
    assert got == [("AAA", None), ("NUL", None), ("OLX", "not_paper_playable"), ("PMEI", "manually_excluded"),
                   ("TKX", "not_paper_playable"), ("UNH", "not_paper_playable")]
    cards = scope.classify_cards(catalog.current_catalog(entries_df(spark, [entry("Plain", [playable_face()])])))
    audit = {(r["entity"], r["outcome"]): (r["record_count"], r["rules"]) for r in scope.filter_audit(cards, classified).collect()}
    assert audit[("sets", "total")][0] == 6
    assert audit[("sets", "kept")][0] + audit[("sets", "manually_excluded")][0] + audit[("sets", "not_paper_playable")][0] == 6
    assert audit[("sets", "manually_excluded")][1] == ["PMEI"]
    assert "PMEI" in audit[("sets", "not_paper_playable")][1] and "UNH" in audit[("sets", "not_paper_playable")][1]
    assert audit[("cards", "funny")] == (0, [])
    assert audit[("cards", "kept")][0] == 1


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_audit_adds_up(spark, data_root, folder_name):
    from grimoire.plans import design_queries as dq

    audit = dq.filter_audit(spark, f"{data_root}/{folder_name}").collect()
    for entity in ("cards", "sets"):
        counts = {r["outcome"]: r["record_count"] for r in audit if r["entity"] == entity}
        assert sum(v for k, v in counts.items() if k != "total") == counts["total"]


def test_own_lists_change_scope_and_audit(spark):
    rows = [entry("Saga", [playable_face(layout="Saga")]), entry("Token", [playable_face(layout="token")])]
    lists = scope.ScopeLists(layouts=["saga"], manual_sets=["AAA"])
    cards = scope.classify_cards(catalog.current_catalog(entries_df(spark, rows)), lists)
    assert {r["card_key"]: r["exclusion_reason"] for r in cards.collect()} == {"Saga": "nonstandard_layout", "Token": None}
    sets = scope.classify_sets(sets_df(spark, [("AAA", None, "A", None, None, "core", 1, None)]), lists)
    audit = {(r["entity"], r["outcome"]): (r["record_count"], r["rules"]) for r in scope.filter_audit(cards, sets, lists=lists).collect()}
    assert audit["cards", "nonstandard_layout"] == (1, ["saga"])
    assert audit["sets", "manually_excluded"] == (1, ["AAA"])


def test_missing_lists_count_the_same_without_ansi_mode(spark):
    face = playable_face(colors=None, printings=None, rulings=None, legalities=None)
    faces = entries_df(spark, [entry("Bare", [face])]).select(F.explode("faces").alias("f")).select("f.*")
    columns = [*core.color_flag_columns(F.col("colors"))[:1], core.legality_columns(F.col("legalities"))[0], *core.collection_size_columns()]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert tuple(faces.select(*columns).first()) == (True, 0, 0, 0)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
