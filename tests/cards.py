"""Builders of small made-up catalog rows for tests."""

import datetime as dt

from grimoire import schemas

FACE_FIELDS = [f.name for f in schemas.FACE.fields]


def face(**fields):
    unknown = set(fields) - set(FACE_FIELDS)
    assert not unknown, unknown
    return tuple(fields.get(name) for name in FACE_FIELDS)


def playable_face(**fields):
    base = {"name": fields.get("name", "Card"), "layout": "normal", "types": ["Creature"],
            "legalities": {"commander": "Legal"}, "printings": ["AAA"], "manaValue": 2.0,
            "colors": ["W"], "text": "Flying", "power": "2", "toughness": "2"}
    base.update(fields)
    return face(**base)


def entry(card_key, faces, archive="a.json.xz", date="2025-01-01", version="1", landed=None):
    landed = landed or dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    return (card_key, archive, date, version, landed, faces)


def entries_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CARD_ENTRIES)


def sets_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SET_RECORD)
