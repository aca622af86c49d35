"""Staging layer: flatten kept catalog entries and set records into five normalized tables.

The build runs in three visible steps so each can be audited:

1. `raw_staging` flattens nested records into rows (nulls as delivered, numbers as parsed);
2. `fill_defaults` replaces nulls that mean a value ('' / 0 / false);
3. `coerce_types` converts to the declared types; a value that cannot convert becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grimoire import schemas
from grimoire.functions import slug, whole_number
from grimoire.session import ensure_checkpoint_dir

STAGING_TABLES = ("cards", "faces", "keywords", "types", "sets")

# Nulls that mean a value, per staging table and column, with the value they mean.
FILL_DEFAULTS: dict[str, dict[str, object]] = {
    "cards": {
        "id": "",
        "name": "",
        "mana_value": 0,
        "has_alt_deck_limit": False,
        "is_game_changer": False,
        "is_reserved": False,
    },
    "faces": {"card_id": "", "name": "", "text": "", "type": "", "face_index": 0, "mana_value": 0},
    "keywords": {"card_id": "", "keyword": ""},
    "types": {"card_id": "", "type": "", "face_index": 0},
    "sets": {"id": "", "name": "", "block": "", "total_cards": 0},
}

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(col: Column) -> Column:
    """YYYY-MM-DD text to a date; other forms and impossible dates give null."""
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


# Conversions to the declared staging types, applied after filling: (target type, expression).
COERCIONS: dict[str, dict[str, tuple[str, object]]] = {
    "cards": {"mana_value": ("bigint", whole_number)},
    "faces": {"mana_value": ("bigint", whole_number)},
    "sets": {
        "release_date": ("date", parse_iso_date),
        "total_cards": ("bigint", lambda c: c.try_cast("bigint")),
    },
}


def with_card_id(kept: DataFrame) -> DataFrame:
    """Kept cards with their slug id computed once for every table derived from them."""
    if "card_id" in kept.columns:
        return kept
    return kept.withColumn("card_id", slug(F.col("card_key")))


def _card_id() -> Column:
    return F.col("card_id")


def _face0() -> Column:
    return F.get(F.col("faces"), 0)


def raw_cards(kept: DataFrame) -> DataFrame:
    """One row per kept card from its first face, before filling."""
    f0 = _face0()
    return with_card_id(kept).select(
        _card_id().alias("id"),
        f0.getField("colorIdentity").alias("color_identity"),
        f0.getField("edhrecRank").alias("edh_rec_rank"),
        f0.getField("hasAlternativeDeckLimit").alias("has_alt_deck_limit"),
        f0.getField("isGameChanger").alias("is_game_changer"),
        f0.getField("isReserved").alias("is_reserved"),
        f0.getField("layout").alias("layout"),
        f0.getField("legalities").alias("legalities"),
        f0.getField("manaValue").alias("mana_value"),
        f0.getField("name").alias("name"),
        f0.getField("printings").alias("printings"),
        f0.getField("rulings").alias("rulings"),
    )


def raw_faces(kept: DataFrame) -> DataFrame:
    """One row per face of each kept card, 0-based face_index, before filling."""
    exploded = with_card_id(kept).select("card_id", F.posexplode("faces").alias("pos", "f"))
    f = F.col("f")
    face_mv = f.getField("faceManaValue")
    return exploded.select(
        "card_id",
        F.col("pos").cast("bigint").alias("face_index"),
        F.coalesce(F.nullif(f.getField("faceName"), F.lit("")), f.getField("name")).alias("name"),
        f.getField("side").alias("side"),
        f.getField("colors").alias("colors"),
        f.getField("defense").alias("defense"),
        F.when(face_mv.isNull() | (face_mv == 0), f.getField("manaValue")).otherwise(face_mv).alias("mana_value"),
        f.getField("loyalty").alias("loyalty"),
        f.getField("manaCost").alias("mana_cost"),
        f.getField("power").alias("power"),
        f.getField("text").alias("text"),
        f.getField("toughness").alias("toughness"),
        f.getField("type").alias("type"),
    )


def raw_keywords(kept: DataFrame) -> DataFrame:
    """Distinct (card_id, keyword) from each kept card's first face only."""
    return with_card_id(kept).select("card_id", F.explode(_face0().getField("keywords")).alias("keyword")).distinct()


def raw_types(kept: DataFrame) -> DataFrame:
    """Distinct (card_id, face_index, type_kind, type): each face's types, supertypes, subtypes."""
    exploded = with_card_id(kept).select("card_id", F.posexplode("faces").alias("pos", "f"))
    kinds = F.array(
        F.struct(F.lit("type").alias("kind"), F.col("f.types").alias("values")),
        F.struct(F.lit("supertype").alias("kind"), F.col("f.supertypes").alias("values")),
        F.struct(F.lit("subtype").alias("kind"), F.col("f.subtypes").alias("values")),
    )
    return (
        exploded.select("card_id", F.col("pos").cast("bigint").alias("face_index"), F.inline(kinds))
        .select("card_id", "face_index", F.col("kind").alias("type_kind"), F.explode("values").alias("type"))
        .distinct()
    )


def raw_sets(kept_sets: DataFrame) -> DataFrame:
    """Kept set records renamed to staging names, before filling and conversion."""
    return kept_sets.select(
        F.col("code").alias("id"),
        F.col("parentCode").alias("parent_set"),
        F.col("name"),
        F.col("releaseDate").alias("release_date"),
        F.col("block"),
        F.col("type"),
        F.col("totalSetSize").alias("total_cards"),
    )


def raw_staging(kept_cards: DataFrame, kept_sets: DataFrame) -> dict[str, DataFrame]:
    """The five staging tables as flattened rows, before filling and conversion."""
    kept_cards = with_card_id(kept_cards)
    return {
        "cards": raw_cards(kept_cards),
        "faces": raw_faces(kept_cards),
        "keywords": raw_keywords(kept_cards),
        "types": raw_types(kept_cards),
        "sets": raw_sets(kept_sets),
    }


def fill_defaults(table: str, df: DataFrame) -> DataFrame:
    """Replace the nulls that mean a value; other columns keep their nulls."""
    fills = FILL_DEFAULTS.get(table, {})
    return df.select(
        *[F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills else F.col(c) for c in df.columns]
    )


def coerce_types(table: str, df: DataFrame) -> DataFrame:
    """Convert to the declared staging types and select the contract columns in order.

    Extra lineage columns (card_key on cards) are kept after the contract columns.
    """
    conversions = COERCIONS.get(table, {})
    declared = schemas.STAGING[table]
    out = []
    for field in declared.fields:
        col = F.col(field.name)
        if field.name in conversions:
            col = conversions[field.name][1](col)
        out.append(col.cast(field.dataType).alias(field.name))
    extras = [F.col(c) for c in df.columns if c not in schemas.columns(declared)]
    return df.select(*out, *extras)


def finish_staging(table: str, df: DataFrame) -> DataFrame:
    """Fill defaults and convert types in one projection (same result as coerce_types after
    fill_defaults), with the declared columns first and lineage columns after them."""
    fills = FILL_DEFAULTS.get(table, {})
    conversions = COERCIONS.get(table, {})
    declared = schemas.STAGING[table]
    out = []
    for field in declared.fields:
        col = F.col(field.name)
        if field.name in fills:
            col = F.coalesce(col, F.lit(fills[field.name]))
        if field.name in conversions:
            col = conversions[field.name][1](col)
        out.append(col.cast(field.dataType).alias(field.name))
    extras = [F.col(c) for c in df.columns if c not in declared.fieldNames()]
    return df.select(*out, *extras)


def build_staging(kept_cards: DataFrame, kept_sets: DataFrame) -> dict[str, DataFrame]:
    """Filled and typed staging tables: flatten, fill, convert."""
    raw = raw_staging(kept_cards, kept_sets)
    return {name: finish_staging(name, df) for name, df in raw.items()}


def contract_view(table: str, df: DataFrame) -> DataFrame:
    """Only the declared columns of a staging table, in declared order."""
    return df.select(*schemas.columns(schemas.STAGING[table]))


def fill_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per filled column: how many nulls the default replaced."""
    parts = []
    for table, fills in FILL_DEFAULTS.items():
        aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in fills]
        stacked = ", ".join(f"'{c}', '{_default_text(v)}', `{c}`" for c, v in fills.items())
        parts.append(
            raw[table]
            .agg(*aggs)
            .selectExpr(
                f"'{table}' as table_name",
                f"stack({len(fills)}, {stacked}) as (column_name, default_value, filled_count)",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "default_value", F.col("filled_count").cast("bigint"))


def _default_text(value: object) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def coerce_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per converted column: values non-null after filling but null after conversion."""
    parts = []
    for table, conversions in COERCIONS.items():
        filled = fill_defaults(table, raw[table])
        aggs = [
            F.count_if(F.col(c).isNotNull() & fn(F.col(c)).isNull()).alias(c) for c, (_, fn) in conversions.items()
        ]
        stacked = ", ".join(f"'{c}', '{t}', `{c}`" for c, (t, _) in conversions.items())
        parts.append(
            filled.agg(*aggs).selectExpr(
                f"'{table}' as table_name",
                f"stack({len(conversions)}, {stacked}) as (column_name, target_type, failed_count)",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "target_type", F.col("failed_count").cast("bigint"))


def with_row_positions(df: DataFrame, keys: list[str], position: str = "row_position") -> DataFrame:
    """Rows in key order with their 1-based position, without funnelling rows into one task.

    The rows are range-sorted and checkpointed with their partition and in-partition offset;
    only one count per partition (a table as small as the partition count) is combined to get
    each partition's starting position.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    starts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = starts.selectExpr(
        "_pid", "_first", "coalesce(sum(_n) over (order by _pid rows between unbounded preceding and 1 preceding), 0) as _offset"
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(position, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_offset")
    )
