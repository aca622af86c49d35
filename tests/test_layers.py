"""Staging and core rules on made-up cards with hand-computed answers."""

import datetime as dt

from cards import entries_df, entry, face, playable_face, sets_df
from grimoire.operators import staging
from grimoire.plans.warehouse import Warehouse


def warehouse(spark, rows, sets):
    return Warehouse(entries_df(spark, rows), sets_df(spark, sets))


SETS = [
    ("CCC", None, "Ccc", "2001-05-05", None, "expansion", 10, None),
    ("BBB", None, "Bbb", "2001-05-05", None, "expansion", None, None),
    ("SOON", None, "Soon", "soon", None, "core", 5, None),
    ("BAD", None, "Bad", "2025-02-30", None, "core", 5, None),
    ("OLD", None, "Old", "1994-01-01", "Blk", "core", 5, None),
]


def test_staging_and_core_edge_cases(spark):
    rows = [
        entry("A B", [playable_face(name="A B", keywords=["Flying", "Flying"], printings=["CCC", "BBB"])]),
        entry("A-B", [playable_face(name="A-B", printings=["SOON", "BAD"])]),
        entry("Two // Face", [
            playable_face(name="Two", faceName="", manaValue=3.0, faceManaValue=0.0, colors=["W"], keywords=["Haste"]),
            playable_face(name="Two", faceName="Back", manaValue=3.0, faceManaValue=0.0, colors=["U"],
                          keywords=["Ward"], power="2", toughness="0", text=None, types=["Creature", "creature"]),
        ]),
        entry("Odd Stats", [playable_face(name="Odd Stats", power="*", toughness="1+*", manaValue=0.5, loyalty=".5", text="a b  c",
                                          printings=["OLD", "CCC"], legalities={"Modern": "Legal", "commander": "Legal"},
                                          types=None, keywords=None)]),
    ]
    wh = warehouse(spark, rows, SETS)
    cards = {r["name"]: r for r in wh.core["cards"].collect()}
    assert cards["A B"]["id"] == cards["A-B"]["id"] == "a-b"
    assert cards["A B"]["first_printing_set"] == "CCC" and cards["A B"]["first_printing_date"] == dt.date(2001, 5, 5)
    assert cards["A-B"]["first_printing_set"] is None
    assert cards["Odd Stats"]["first_printing_set"] == "OLD"
    assert cards["Odd Stats"]["mana_value"] is None
    assert cards["Odd Stats"]["legalities_count"] == 2 and cards["Odd Stats"]["is_legal_modern"] is False
    assert cards["Two"]["color_count"] == 2 and cards["Two"]["is_multi"]
    assert cards["Two"]["face_count"] == 2
    faces = {(r["card_id"], r["face_index"]): r for r in wh.core["card_faces"].collect()}
    front, back = faces[("two-face", 0)], faces[("two-face", 1)]
    assert front["name"] == "Two" and front["mana_value"] == 3 and back["name"] == "Back"
    assert back["pt_ratio"] is None and back["text"] == ""
    odd = faces[("odd-stats", 0)]
    assert odd["power_num"] is None and odd["power_is_variable"] and odd["loyalty_num"] == 0.5
    keywords = sorted((r["card_id"], r["keyword"]) for r in wh.core["keywords"].collect())
    assert keywords == [("a-b", "Flying"), ("two-face", "Haste")]
    assert cards["Odd Stats"]["type_count"] is None and cards["Odd Stats"]["keyword_count"] == 0
    assert cards["Odd Stats"]["text_tokens"] == 3
    unique = {tuple(r["key_values"]): r["occurrences"] for r in staging_checks(wh)}
    assert unique[("a-b",)] == 2
    sets = {r["id"]: r for r in wh.staging["sets"].collect()}
    assert sets["SOON"]["release_date"] is None and sets["BAD"]["release_date"] is None
    assert sets["BBB"]["total_cards"] == 0 and sets["CCC"]["block"] == ""
    creatures = {(r["card_id"], r["face_index"]): r["stat_efficiency"] for r in wh.creatures.collect()}
    assert creatures[("two-face", 1)] == 2 / 3


def staging_checks(wh):
    from grimoire.operators import quality

    return quality.check_unique(wh.staging).collect()
