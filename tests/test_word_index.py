"""The word index of all rules text."""

from collections import Counter

from cards import entries_df, entry, playable_face
from grimoire.operators import precedents
from grimoire.plans.warehouse import Warehouse
from grimoire.sources import tables


def test_index_counts_words_in_tasks_of_limited_size(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(precedents, "_TASK_ROWS", 4)
    texts = {"A": "Draw, draw: a card!", "B": "b a b a b", "C": None, "D": "one two three four five six seven"}
    precedents.write_word_index(entries_df(spark, [entry(key, [playable_face(text=text)]) for key, text in texts.items()]), scratch_dir)
    rows = spark.read.parquet(f"{scratch_dir}/words")
    words = {"A": ["draw", "draw", "a", "card"], "B": "b a b a b".split(), "D": texts["D"].split()}
    expected = {(word, key, len(own), n) for key, own in words.items() for word, n in Counter(own).items()}
    assert {tuple(r) for r in rows.select("word", "card_key", "length", "times").collect()} == expected
    assert len(rows.inputFiles()) > 1
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/totals").collect()] == [(4, 4.0)]
    found = precedents.search_rules_text(spark, scratch_dir, ["draw a", "seven", "none"]).orderBy("query", "rank").collect()
    assert [(r["query"], r["rank"], r["card_key"]) for r in found] == [("draw a", 1, "A"), ("draw a", 2, "B"), ("seven", 1, "D")]


def test_keywords_are_those_of_the_core_table(spark, odd):
    core = Warehouse.from_folder(spark, odd).core["keywords"].select("keyword").distinct()
    found = precedents.keywords_in_scope(tables.card_entries(spark, odd))
    assert sorted(r[0] for r in found.collect()) == sorted(r[0] for r in core.collect())
