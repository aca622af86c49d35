"""Semantic views: the analysis-ready relations the design reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire import rules
from grimoire.functions import release_period, release_period_order
from grimoire.operators.core import COLOR_FLAGS
from grimoire.operators.joins import lookup_join

TYPE_FLAGS = tuple(f"is_{t}" for t in rules.CARD_TYPES)


def card_type_flags(types: DataFrame) -> DataFrame:
    """Seven card-type flags per card id from its 'type' rows on any face."""
    is_type = F.col("type_kind") == "type"
    lowered = F.lower(F.col("type"))
    return types.groupBy("card_id").agg(
        *[F.bool_or(is_type & (lowered == t)).alias(f"is_{t}") for t in rules.CARD_TYPES]
    )


def complexity_score(tokens, rulings, weight: int = rules.RULINGS_WEIGHT):
    return (F.coalesce(tokens, F.lit(0)) + F.lit(weight) * F.coalesce(rulings, F.lit(0))).cast("bigint")


def v_card_design_features(core_cards: DataFrame, types: DataFrame, weight: int = rules.RULINGS_WEIGHT) -> DataFrame:
    """One analysis row per core card: first-print timing, colors, text metrics, score, types."""
    flags = card_type_flags(types)
    cards = core_cards.alias("c")
    joined = cards.join(flags.alias("t"), F.col("c.id") == F.col("t.card_id"), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.col("c.id").alias("card_id"),
        F.col("c.name").alias("card_name"),
        F.col("c.first_printing_date").alias("first_printing_date"),
        F.year("c.first_printing_date").cast("bigint").alias("first_printing_year"),
        F.col("c.mana_value").alias("mana_value"),
        F.col("c.color_identity").alias("color_identity"),
        F.coalesce("c.color_count", zero).alias("color_count"),
        *[F.coalesce(F.col(f"c.{c}"), F.lit(False)).alias(c) for c in ("is_colorless", "is_mono", "is_multi")],
        *[F.coalesce(F.col(f"c.{c}"), F.lit(False)).alias(c) for c in COLOR_FLAGS],
        *[
            F.coalesce(F.col(f"c.{c}"), zero).alias(c)
            for c in ("face_count", "text_length", "text_tokens", "rulings_count", "printings_count")
        ],
        complexity_score(F.col("c.text_tokens"), F.col("c.rulings_count"), weight).alias("design_complexity_score"),
        *[F.coalesce(F.col(f"t.{c}"), F.lit(False)).alias(c) for c in TYPE_FLAGS],
    )


def v_creature_design_features(card_faces: DataFrame, types: DataFrame, design: DataFrame) -> DataFrame:
    """One row per creature face with numeric power and toughness and a positive mana value."""
    creature_faces = (
        types.where((F.col("type_kind") == "type") & (F.lower(F.col("type")) == "creature"))
        .select("card_id", "face_index")
        .distinct()
    )
    faces = card_faces.join(creature_faces, ["card_id", "face_index"], "left_semi").where(
        F.col("power_num").isNotNull() & F.col("toughness_num").isNotNull() & (F.col("mana_value") > 0)
    )
    years = design.select("card_id", "first_printing_year")
    joined = faces.join(years, "card_id", "left")
    stat_total = F.col("power_num") + F.col("toughness_num")
    return joined.select(
        "card_id",
        "face_index",
        F.col("name").alias("face_name"),
        "first_printing_year",
        "mana_value",
        F.col("power_num").alias("power"),
        F.col("toughness_num").alias("toughness"),
        "pt_ratio",
        stat_total.alias("stat_total"),
        (stat_total / F.col("mana_value")).alias("stat_efficiency"),
        F.col("mana_cost_is_variable").alias("has_variable_mana_cost"),
        "is_colorless",
        *COLOR_FLAGS,
    )


def color_category():
    return (
        F.when(F.col("is_colorless"), F.lit("Colorless"))
        .when(F.col("is_mono"), F.lit("Monocolored"))
        .when(F.col("is_multi"), F.lit("Multicolored"))
        .otherwise(F.lit("Unknown"))
    )


def v_color_mechanics(keywords: DataFrame, design: DataFrame) -> DataFrame:
    """One row per card keyword joined to the card's color structure and first-print year."""
    cards = design.select("card_id", "first_printing_year", "color_count", "is_colorless", "is_mono", "is_multi", *COLOR_FLAGS)
    joined = keywords.join(cards, "card_id")
    return joined.select(
        "card_id",
        F.col("keyword").alias("mechanic"),
        "first_printing_year",
        "color_count",
        *COLOR_FLAGS,
        color_category().alias("color_category"),
    )


def set_card_map(core_cards: DataFrame) -> DataFrame:
    """Every printing of every card row, reprints and unknown sets included."""
    return core_cards.select(F.col("id").alias("card_id"), F.explode("printings").alias("set_id"))


PROFILE_SHARES = (
    *[(f"{t}_type_share", f"is_{t}") for t in ("creature", "artifact", "enchantment", "instant", "sorcery", "planeswalker", "land")],
    *[(f"{name}_color_share", f"is_{name}") for name, _, _ in rules.COLORS],
    ("colorless_proportion", "is_colorless"),
    ("mono_card_proportion", "is_mono"),
    ("multi_card_proportion", "is_multi"),
)


PROFILE_MEANS = (
    ("avg_mana_value", "mana_value"),
    ("avg_color_count", "color_count"),
    ("avg_text_tokens", "text_tokens"),
    ("avg_rulings_count", "rulings_count"),
    ("avg_complexity_score", "design_complexity_score"),
)


PROFILE_SUMS = (
    "cards",
    *[f"{column}_{part}" for _, column in PROFILE_MEANS for part in ("sum", "known")],
    *[flag for _, flag in PROFILE_SHARES],
)


def set_card_sums(core_cards: DataFrame, design: DataFrame) -> DataFrame:
    """(card_id, set_id) of every printing with PROFILE_SUMS, what the card id adds to the set's profile.

    Every printing counts each design row of its card id. Names without Latin letters share an empty
    id, so design rows are summed per id first: a printing then meets one row, not all of them.
    """
    per_card = design.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("cards"),
        *[F.sum(column).alias(f"{column}_sum") for _, column in PROFILE_MEANS],
        *[F.count(column).alias(f"{column}_known") for _, column in PROFILE_MEANS],
        *[F.count_if(F.col(flag)).alias(flag) for _, flag in PROFILE_SHARES],
    )
    return set_card_map(core_cards).join(per_card, "card_id").select("card_id", "set_id", *PROFILE_SUMS)


def set_profile_of_sums(totals: DataFrame, sets: DataFrame) -> DataFrame:
    """The design profile of in-scope sets from the total of PROFILE_SUMS of each set_id."""
    per_set = totals.select(
        "set_id",
        F.col("cards").alias("paper_constructed_cards_in_set"),
        *[(F.col(f"{c}_sum") / F.nullif(F.col(f"{c}_known"), F.lit(0))).alias(name) for name, c in PROFILE_MEANS],
        *[(F.col(flag) / F.col("cards")).alias(name) for name, flag in PROFILE_SHARES],
    )
    dims = sets.select(
        F.col("id").alias("set_id"),
        F.col("name").alias("set_name"),
        "release_date",
        F.year("release_date").cast("bigint").alias("release_year"),
        F.col("type").alias("set_type"),
        F.col("total_cards").alias("all_cards_in_set"),
    )
    return lookup_join(per_set, dims, "set_id").select(
        "set_id",
        "set_name",
        "release_date",
        "release_year",
        "set_type",
        "all_cards_in_set",
        F.col("paper_constructed_cards_in_set").cast("bigint"),
        *[name for name, _ in PROFILE_MEANS],
        *[name for name, _ in PROFILE_SHARES],
    )


def v_set_design_profile(core_cards: DataFrame, design: DataFrame, sets: DataFrame) -> DataFrame:
    """Per in-scope set with cards: means of design features and type and color shares.

    Card-set pairs are aggregated per set before touching the set dimension, so the hot sets
    that hold many cards are combined map-side.
    """
    totals = set_card_sums(core_cards, design).groupBy("set_id").agg(*[F.sum(c).alias(c) for c in PROFILE_SUMS])
    return set_profile_of_sums(totals, sets)


def release_periods(design: DataFrame) -> DataFrame:
    years = design.select("first_printing_year").distinct()
    return years.select("first_printing_year", release_period(F.col("first_printing_year")).alias("release_period"))


def release_period_orders(design: DataFrame) -> DataFrame:
    years = design.select("first_printing_year").distinct()
    return years.select(
        "first_printing_year", release_period_order(F.col("first_printing_year")).alias("release_period_order")
    )
