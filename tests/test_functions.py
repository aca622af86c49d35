"""Column helpers against hand-computed values, including awkward inputs."""

from pyspark.sql import functions as F

from grimoire.functions import (
    parse_plain_number,
    release_period,
    release_period_order,
    round_half_away,
    round_half_even_int,
    slug,
    token_count,
    whole_number,
)


def one_col(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_slug(spark):
    keys = ["+2 Mace", "Aang's Journey", "Gloom's Relic // Back", "Éternal Ñight Ørb", "Æther Vial",
            "A B", "A-B", "A B ", "!!!", "Straße"]
    got = [r[0] for r in one_col(spark, keys, "string").select(slug(F.col("v"))).collect()]
    assert got == ["2-mace", "aang-s-journey", "gloom-s-relic-back", "eternal-night-orb", "aether-vial",
                   "a-b", "a-b", "a-b", "", "strasse"]


def test_token_count_uses_unicode_whitespace(spark):
    texts = ["", "   ", "one", "two words", "a b", "a b\tc", "a\x1cb", "line\r\nbreak", " lead trail "]
    got = [r[0] for r in one_col(spark, texts, "string").select(token_count(F.col("v"))).collect()]
    assert got == [0, 0, 1, 2, 2, 3, 2, 2, 2]


def test_plain_numbers(spark):
    stats = ["3", "-1", "2.0", ".5", " 3", "*", "1+*", "*+1", "?", "∞", "X", "2²", None, "1e3", "NaN"]
    got = [r[0] for r in one_col(spark, stats, "string").select(parse_plain_number(F.col("v"))).collect()]
    assert got == [3.0, -1.0, 2.0, 0.5, 3.0, None, None, None, None, None, None, None, None, None, None]


def test_whole_number(spark):
    got = [r[0] for r in one_col(spark, [0.0, 3.0, 0.5, None], "double").select(whole_number(F.col("v"))).collect()]
    assert got == [0, 3, None, None]


def test_rounding(spark):
    df = one_col(spark, [0.145, 0.285, 2.5, 3.5, 2.7, -0.145], "double")
    got = df.select(round_half_away(F.col("v"), 2), round_half_even_int(F.col("v"))).collect()
    assert [r[0] for r in got] == [0.14, 0.28, 2.5, 3.5, 2.7, -0.14]
    assert [r[1] for r in got] == [0, 0, 2, 4, 3, 0]


def test_release_periods(spark):
    df = one_col(spark, [1993, 1995, 1996, 2020, 2021, None], "bigint")
    got = df.select(release_period(F.col("v")), release_period_order(F.col("v"))).collect()
    assert [r[0] for r in got] == ["1993-1995", "1993-1995", "1996-2000", "2016-2020", "2021-Present", "2021-Present"]
    assert [r[1] for r in got] == [1, 1, 2, 6, 7, 7]


def test_token_count_matches_python_split_on_random_text(spark):
    import random

    rng = random.Random(7)
    spaces = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0",
              " ", " ", " ", " ", " ", " ", " ", " ", "　"]
    letters = list("abcXYZ019+/'é—") + ["​", "᠎", "﻿"]
    texts = ["".join(rng.choice(spaces + letters) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    got = [r[0] for r in one_col(spark, texts, "string").select(token_count(F.col("v"))).collect()]
    assert got == [len(t.split()) for t in texts]


def test_slug_shape_on_random_keys(spark):
    import random
    import re

    rng = random.Random(11)
    alphabet = list("ab AB-'/,.09") + ["É", "ñ", "Ø", "æ", "ß", "Ł", "ı", "字", " "]
    keys = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 25))) for _ in range(300)]
    df = one_col(spark, keys, "string").select(slug(F.col("v")).alias("s"))
    once = [r[0] for r in df.collect()]
    twice = [r[0] for r in df.select(slug(F.col("s"))).collect()]
    assert once == twice
    assert all(re.fullmatch(r"([a-z0-9]+(-[a-z0-9]+)*)?", s) for s in once)


def test_slugs_of_accents_ligatures_and_modified_letters(spark):
    names = {
        "E\u0301ternal": "eternal",
        "\ufb01re": "fire",
        "\u01fdon": "aeon",
        "\u01fere": "ore",
        "\u0192lorin": "florin",
        "\u00c6ther Straße": "aether-strasse",
        "\u0141ód\u017a": "lodz",
        "\u0181o\u1eaf": "boa",
    }
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r[0]: r[1] for r in df.select("name", slug(F.col("name"))).collect()} == names
