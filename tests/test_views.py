"""Semantic views against numbers worked out by hand."""

from cards import entries_df, entry, playable_face, sets_df
from grimoire.plans.warehouse import Warehouse


def test_set_profile_counts_every_card_that_shares_an_id(spark):
    # Made up for the test: two names without Latin letters, which share the empty id.
    rows = [
        entry("一", [playable_face(name="一", manaValue=1.0, text="one two", printings=["AAA"])]),
        entry("二", [playable_face(name="二", manaValue=4.0, text="one", colors=[], types=["Land"], printings=["AAA", "BBB"])]),
        entry("Elf", [playable_face(name="Elf", manaValue=7.0, text="a b c d", colors=["G"], printings=["AAA"])]),
    ]
    sets = [(code, None, code, "2001-02-03", None, "expansion", 9, None) for code in ("AAA", "BBB", "CCC")]
    warehouse = Warehouse(entries_df(spark, rows), sets_df(spark, sets))
    names = ("paper_constructed_cards_in_set", "avg_mana_value", "avg_text_tokens", "creature_type_share", "land_type_share",
             "green_color_share", "release_year")
    found = {r["set_id"]: tuple(r[n] for n in names) for r in warehouse.set_profile.collect()}
    # AAA prints both cards with the empty id, and each printing counts both: two times two, and the elf.
    # Words and types belong to the id, so both cards have three words and are creature and land.
    assert found == {
        "AAA": (5, (2 * (1 + 4) + 7) / 5, (2 * (3 + 3) + 4) / 5, 5 / 5, 4 / 5, 1 / 5, 2001),
        "BBB": (2, 2.5, 3.0, 1.0, 1.0, 0.0, 2001),
    }
