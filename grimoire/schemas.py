"""Declared schemas of the raw inputs and of the staging and core layers.

The staging and core contracts are checked for column presence and type only; column order and
extra columns are allowed.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_STRINGS = T.ArrayType(_S)
_LEGALITIES = T.MapType(_S, _S)
_RULINGS = T.ArrayType(T.StructType([T.StructField("date", _S), T.StructField("text", _S)]))


_SIMPLE = {
    "string": _S,
    "bigint": _L,
    "double": _D,
    "boolean": _B,
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
    "array<string>": _STRINGS,
}


def _struct(spec: str) -> T.StructType:
    """A flat struct from 'name type, ...' (simple types only), usable without a session."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE[type_name]))
    return T.StructType(fields)


# One face of a card as the catalog feed delivers it.
FACE = T.StructType(
    [
        T.StructField("name", _S),
        T.StructField("faceName", _S),
        T.StructField("layout", _S),
        T.StructField("side", _S),
        T.StructField("manaCost", _S),
        T.StructField("manaValue", _D),
        T.StructField("faceManaValue", _D),
        T.StructField("colors", _STRINGS),
        T.StructField("colorIdentity", _STRINGS),
        T.StructField("type", _S),
        T.StructField("supertypes", _STRINGS),
        T.StructField("types", _STRINGS),
        T.StructField("subtypes", _STRINGS),
        T.StructField("text", _S),
        T.StructField("power", _S),
        T.StructField("toughness", _S),
        T.StructField("loyalty", _S),
        T.StructField("defense", _S),
        T.StructField("keywords", _STRINGS),
        T.StructField("legalities", _LEGALITIES),
        T.StructField("printings", _STRINGS),
        T.StructField("rulings", _RULINGS),
        T.StructField("edhrecRank", _L),
        T.StructField("isFunny", _B),
        T.StructField("isReserved", _B),
        T.StructField("isGameChanger", _B),
        T.StructField("hasAlternativeDeckLimit", _B),
    ]
)
FACES = T.ArrayType(FACE)

# One set record as the set-list feed delivers it.
SET_RECORD = _struct(
    "code string, parentCode string, name string, releaseDate string, block string, "
    "type string, totalSetSize bigint, isOnlineOnly boolean"
)

# Landed catalog entries: one card map entry per row.
CARD_ENTRIES = T.StructType(
    [
        T.StructField("card_key", _S),
        T.StructField("archive_name", _S),
        T.StructField("data_date", _S),
        T.StructField("data_version", _S),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("faces", FACES),
    ]
)

# A binary-file listing of landed archives and a text listing of checksum sidecars.
ARCHIVE_BLOBS = _struct("path string, modificationTime timestamp, length bigint, content binary")
ARCHIVE_CHECKSUMS = _struct("path string, value string")

STAGING = {
    "cards": T.StructType(
        [
            T.StructField("id", _S),
            T.StructField("color_identity", _STRINGS),
            T.StructField("edh_rec_rank", _L),
            T.StructField("has_alt_deck_limit", _B),
            T.StructField("is_game_changer", _B),
            T.StructField("is_reserved", _B),
            T.StructField("layout", _S),
            T.StructField("legalities", _LEGALITIES),
            T.StructField("mana_value", _L),
            T.StructField("name", _S),
            T.StructField("printings", _STRINGS),
            T.StructField("rulings", _RULINGS),
        ]
    ),
    "faces": _struct(
        "card_id string, face_index bigint, name string, side string, colors array<string>, "
        "defense string, mana_value bigint, loyalty string, mana_cost string, power string, "
        "text string, toughness string, type string"
    ),
    "keywords": _struct("card_id string, keyword string"),
    "types": _struct("card_id string, face_index bigint, type_kind string, type string"),
    "sets": _struct(
        "id string, parent_set string, name string, release_date date, block string, type string, "
        "total_cards bigint"
    ),
}

CORE = {
    "cards": T.StructType(
        [
            T.StructField("id", _S),
            T.StructField("name", _S),
            T.StructField("mana_value", _L),
            T.StructField("color_identity", _STRINGS),
            T.StructField("edh_rec_rank", _L),
            T.StructField("has_alt_deck_limit", _B),
            T.StructField("is_game_changer", _B),
            T.StructField("is_reserved", _B),
            T.StructField("layout", _S),
            T.StructField("color_count", _L),
            T.StructField("is_colorless", _B),
            T.StructField("is_mono", _B),
            T.StructField("is_multi", _B),
            T.StructField("is_white", _B),
            T.StructField("is_blue", _B),
            T.StructField("is_black", _B),
            T.StructField("is_red", _B),
            T.StructField("is_green", _B),
            T.StructField("face_count", _L),
            T.StructField("text_length", _L),
            T.StructField("text_tokens", _L),
            T.StructField("is_legendary", _B),
            T.StructField("type_count", _L),
            T.StructField("keyword_count", _L),
            T.StructField("first_printing_date", T.DateType()),
            T.StructField("first_printing_set", _S),
            T.StructField("legalities_count", _L),
            T.StructField("rulings_count", _L),
            T.StructField("printings_count", _L),
            T.StructField("is_legal_commander", _B),
            T.StructField("is_legal_legacy", _B),
            T.StructField("is_legal_modern", _B),
            T.StructField("is_legal_pauper", _B),
            T.StructField("legalities", _LEGALITIES),
            T.StructField("printings", _STRINGS),
            T.StructField("rulings", _RULINGS),
        ]
    ),
    "card_faces": _struct(
        "card_id string, face_index bigint, name string, side string, colors array<string>, "
        "power string, toughness string, mana_value bigint, mana_cost string, loyalty string, "
        "defense string, power_num double, toughness_num double, loyalty_num double, "
        "defense_num double, power_is_variable boolean, toughness_is_variable boolean, "
        "loyalty_is_variable boolean, mana_cost_is_variable boolean, is_colorless boolean, "
        "is_white boolean, is_blue boolean, is_black boolean, is_red boolean, is_green boolean, "
        "pt_ratio double, type string, text string"
    ),
    "keywords": STAGING["keywords"],
    "types": STAGING["types"],
    "sets": STAGING["sets"],
}

# Keys of the staging tables; sets are not checked for uniqueness.
STAGING_KEYS = {
    "cards": ("id",),
    "faces": ("card_id", "face_index"),
    "keywords": ("card_id", "keyword"),
    "types": ("card_id", "face_index", "type_kind", "type"),
    "sets": ("id",),
}
UNIQUE_CHECKED = ("cards", "faces", "keywords", "types")

# Identifier columns that must never be null.
IDENTIFIER_COLUMNS = ("id", "card_id", "face_index")


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
