"""Core layer: face and card features derived from staging.

Per-card features are rolled up from the child tables keyed by card id; each roll-up is a
partial aggregate and is joined back once. The set dimension is joined by broadcast only after
its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grimoire import rules, schemas
from grimoire.functions import parse_plain_number, token_count
from grimoire.operators.joins import lookup_join

COLOR_FLAGS = tuple(f"is_{name}" for name, _, _ in rules.COLORS)


def face_numeric_stats(faces: DataFrame) -> DataFrame:
    return faces.select(
        "card_id",
        "face_index",
        *[parse_plain_number(F.col(c)).alias(f"{c}_num") for c in ("power", "toughness", "loyalty", "defense")],
    )


def variable_cost(mana_cost: Column) -> Column:
    """The cost holds X, Y, Z or '*' in any case; a null cost is not variable."""
    return F.coalesce(mana_cost.rlike("(?i)[xyz*]"), F.lit(False))


def color_flag_columns(colors: Column) -> list[Column]:
    """is_colorless plus one flag per color from a color list; a null list is colorless."""
    flags = [F.coalesce(F.array_contains(colors, sym), F.lit(False)).alias(f"is_{name}") for name, sym, _ in rules.COLORS]
    colorless = F.coalesce(F.array_size(colors) == 0, F.lit(True)).alias("is_colorless")
    return [colorless, *flags]


def core_card_faces(stg_faces: DataFrame) -> DataFrame:
    """Staging faces plus numeric stats, variable flags, power/toughness ratio and color flags."""
    nums = {c: parse_plain_number(F.col(c)) for c in ("power", "toughness", "loyalty", "defense")}
    with_nums = stg_faces.select(*stg_faces.columns, *[v.alias(f"{k}_num") for k, v in nums.items()])
    out = with_nums.select(
        *with_nums.columns,
        *[
            (F.col(c).isNotNull() & F.col(f"{c}_num").isNull()).alias(f"{c}_is_variable")
            for c in ("power", "toughness", "loyalty")
        ],
        variable_cost(F.col("mana_cost")).alias("mana_cost_is_variable"),
        *color_flag_columns(F.col("colors")),
        F.when(F.col("toughness_num") != 0, F.col("power_num") / F.col("toughness_num")).alias("pt_ratio"),
    )
    return out.select(*schemas.columns(schemas.CORE["card_faces"]), *[c for c in out.columns if c not in schemas.columns(schemas.CORE["card_faces"])])


def core_keywords(stg_keywords: DataFrame) -> DataFrame:
    return stg_keywords.select("card_id", "keyword").distinct()


def core_types(stg_types: DataFrame) -> DataFrame:
    return stg_types.select("card_id", "face_index", "type_kind", "type").distinct()


def core_sets(stg_sets: DataFrame) -> DataFrame:
    return stg_sets.select(*schemas.columns(schemas.CORE["sets"])).distinct()


def face_rollup(card_faces: DataFrame) -> DataFrame:
    """Per card id: face count, text size and tokens, and colors ORed over faces."""
    color_aggs = [F.bool_or(F.col(c)).alias(c) for c in COLOR_FLAGS]
    rolled = card_faces.groupBy("card_id").agg(
        F.count_distinct("face_index").alias("face_count"),
        F.sum(F.length("text")).alias("text_length"),
        F.sum(token_count(F.col("text"))).alias("text_tokens"),
        *color_aggs,
    )
    color_count = sum((F.col(c).cast("bigint") for c in COLOR_FLAGS), F.lit(0).cast("bigint"))
    return rolled.select(
        "card_id",
        F.col("face_count").cast("bigint"),
        F.col("text_length").cast("bigint"),
        F.col("text_tokens").cast("bigint"),
        *COLOR_FLAGS,
        color_count.alias("color_count"),
    ).select(
        "*",
        (F.col("color_count") == 0).alias("is_colorless"),
        (F.col("color_count") == 1).alias("is_mono"),
        (F.col("color_count") > 1).alias("is_multi"),
    )


def card_colors(card_faces: DataFrame) -> DataFrame:
    return face_rollup(card_faces).select(
        "card_id", *COLOR_FLAGS, "color_count", "is_colorless", "is_mono", "is_multi"
    )


def type_rollup(types: DataFrame) -> DataFrame:
    """Per card id: distinct type words and whether any is 'legendary'."""
    return types.groupBy("card_id").agg(
        F.count_distinct("type").cast("bigint").alias("type_count"),
        F.bool_or(F.lower(F.col("type")) == "legendary").alias("is_legendary"),
    )


def keyword_rollup(keywords: DataFrame) -> DataFrame:
    return keywords.groupBy("card_id").agg(F.count_distinct("keyword").cast("bigint").alias("keyword_count"))


def legality_columns(legalities: Column) -> list[Column]:
    playable = list(rules.PLAYABLE_STATUSES)
    count = F.coalesce(
        F.array_size(F.filter(F.map_values(legalities), lambda v: v.isin(playable))), F.lit(0)
    ).cast("bigint")
    flags = [
        F.coalesce(F.try_element_at(legalities, F.lit(fmt)).isin(playable), F.lit(False)).alias(f"is_legal_{fmt}")
        for fmt in ("commander", "legacy", "modern", "pauper")
    ]
    return [count.alias("legalities_count"), *flags]


def collection_size_columns() -> list[Column]:
    return [
        F.coalesce(F.array_size("rulings"), F.lit(0)).cast("bigint").alias("rulings_count"),
        F.coalesce(F.array_size("printings"), F.lit(0)).cast("bigint").alias("printings_count"),
    ]


def dated_sets(sets: DataFrame) -> DataFrame:
    """Earliest release date per set code among rows with a known date."""
    return sets.where(F.col("release_date").isNotNull()).groupBy("id").agg(F.min("release_date").alias("set_date"))


def first_printings(cards: DataFrame, sets: DataFrame) -> DataFrame:
    """Per card id and list of printings: the earliest dated in-scope printing; earlier array position wins a tie.

    Printings are exploded with their position and looked up in the dated set dimension; the
    winner per row is the minimum of (date, position, code).
    """
    printed = cards.select("id", "printings").distinct().select("id", "printings", F.posexplode("printings").alias("pos", "set_code"))
    dates = dated_sets(sets).withColumnRenamed("id", "set_code")
    matched = lookup_join(printed, dates, "set_code")
    return matched.groupBy("id", "printings").agg(
        F.min(F.struct(F.col("set_date"), F.col("pos"), F.col("set_code"))).alias("best")
    ).select(
        "id",
        "printings",
        F.col("best.set_code").alias("first_printing_set"),
        F.col("best.set_date").alias("first_printing_date"),
    )


def core_cards(
    stg_cards: DataFrame,
    card_faces: DataFrame,
    types: DataFrame,
    keywords: DataFrame,
    sets: DataFrame,
) -> DataFrame:
    """Staging cards plus every card-level feature; never drops or multiplies card rows."""
    faces_by_id = face_rollup(card_faces)
    types_by_id = type_rollup(types)
    keywords_by_id = keyword_rollup(keywords)
    printed = first_printings(stg_cards, sets)
    joined = (
        stg_cards.join(faces_by_id, stg_cards["id"] == faces_by_id["card_id"], "left")
        .drop("card_id")
        .join(types_by_id, stg_cards["id"] == types_by_id["card_id"], "left")
        .drop("card_id")
        .join(keywords_by_id, stg_cards["id"] == keywords_by_id["card_id"], "left")
        .drop("card_id")
        .join(printed, ["id", "printings"], "left")  # many cards share a list; ids spread them
    )
    out = joined.select(
        "*",
        *legality_columns(F.col("legalities")),
        *collection_size_columns(),
    ).withColumn("keyword_count", F.coalesce(F.col("keyword_count"), F.lit(0).cast("bigint"))).withColumn(
        "is_legendary", F.coalesce(F.col("is_legendary"), F.lit(False))
    )
    declared = schemas.columns(schemas.CORE["cards"])
    return out.select(*declared)


def card_face_count(stg_cards: DataFrame, card_faces: DataFrame) -> DataFrame:
    ids = stg_cards.select(F.col("id").alias("card_id")).distinct()
    return ids.join(face_rollup(card_faces).select("card_id", "face_count"), "card_id", "left")


def card_text_metrics(stg_cards: DataFrame, card_faces: DataFrame) -> DataFrame:
    ids = stg_cards.select(F.col("id").alias("card_id")).distinct()
    return ids.join(face_rollup(card_faces).select("card_id", "text_length", "text_tokens"), "card_id", "left")
