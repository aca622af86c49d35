"""Core tables kept by refreshes and warehouses built from releases."""

import datetime as dt

from cards import entries_df, entry, playable_face, sets_df
from compare import diff, spark_rows
from grimoire import schemas
from grimoire.plans import incremental
from grimoire.plans import warehouse_queries as wq
from grimoire.plans.warehouse import Warehouse
from grimoire.session import ensure_checkpoint_dir

EARLY, SINCE, LATE = (dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (1, 6, 7))


def test_refreshed_core_equals_a_full_build(spark, scratch_dir):
    ensure_checkpoint_dir(spark)
    old = [
        entry("Stays", [playable_face(keywords=["Flying"])], landed=EARLY),
        entry("Changes", [playable_face(text="a b")], landed=EARLY),
        entry("Leaves", [playable_face()], landed=EARLY),
        entry("Same Id", [playable_face()], landed=EARLY),
        entry("Newer First", [playable_face(text="new")], date="2025-03-01", landed=EARLY),
    ]
    new = [
        entry("Changes", [playable_face(text="a b c")], date="2025-05-01", landed=LATE),
        entry("Leaves", [playable_face(isFunny=True)], date="2025-05-01", landed=LATE),
        entry("Same-Id", [playable_face()], landed=LATE),
        entry("Newer First", [playable_face(text="old")], date="2024-03-01", landed=LATE),
    ]
    sets = sets_df(spark, [("AAA", None, "A", "2000-01-01", None, "expansion", 1, None)])
    incremental.build_core_state(entries_df(spark, old), sets, scratch_dir)
    for _ in range(2):  # running a refresh again changes nothing
        incremental.refresh_core_state(entries_df(spark, old + new), sets, scratch_dir, SINCE, 1)
    full = Warehouse(entries_df(spark, old + new), sets).core
    kept = incremental.read_core_state(spark, scratch_dir, 1)
    for name in schemas.CORE:
        assert diff(spark_rows(kept[name]), spark_rows(full[name].select(kept[name].columns))) is None, name
    changes = {r["table_name"]: tuple(r)[1:] for r in incremental.core_changes(spark, scratch_dir, 1).collect()}
    assert changes["sets"] == (1, 0, 0, 1)
    assert changes["keywords"] == (1, 0, 0, 1)
    assert changes["card_faces"] == (5, 2, 2, 5)
    written = spark.read.parquet(f"{scratch_dir}/cards/refresh=1").select("id").distinct().collect()
    assert {r["id"] for r in written} == {"changes", "same-id", "newer-first"}


def test_refresh_merges_the_catalog_once(spark):
    sets = sets_df(spark, [("AAA", None, "A", "2000-01-01", None, "expansion", 1, None)])
    entries = entries_df(spark, [entry("One", [playable_face(keywords=["Flying"])], landed=EARLY)])
    core = incremental._core(entries, sets)
    for name in incremental.CARD_ID:  # every table starts from the merged cards
        files = core[name].inputFiles()
        assert any("merged-cards" in x for x in files), name


def test_warehouse_from_releases(spark, tiny):
    rows = {(r["layer"], r["object_name"]): r["row_count"] for r in wq.release_warehouse_refresh(spark, tiny).collect()}
    assert len(rows) == 2 + 5 + 5 + 4 + 7
    assert all(n is not None for n in rows.values())
    assert rows["entries", "cards"] >= rows["staging", "cards"] == rows["core", "cards"] > 0
    assert rows["entries", "sets"] >= rows["core", "sets"] > 0


def test_mechanic_pairs_match_counting(spark, tiny):
    core = Warehouse.from_folder(spark, tiny).core
    cards = {}
    for card_id, keyword in core["keywords"].collect():
        cards.setdefault(keyword, set()).add(card_id)
    n = core["cards"].select("id").distinct().count()
    expected = [
        (a, b, len(x), len(y), len(x & y), round(len(x & y) * n / (len(x) * len(y)), 6))
        for a, x in cards.items() for b, y in cards.items() if a < b and x & y
    ]
    assert diff(spark_rows(wq.mechanic_pairs(spark, tiny)), expected) is None
