"""Warehouse jobs end to end: written layers, gates, publishing and restartable refresh."""

import csv
import glob

import pytest
from pyspark.sql import functions as F
from grimoire import schemas
from grimoire.operators import quality
from grimoire.plans import jobs
from grimoire.plans.warehouse import Warehouse
from grimoire.sources import tables


def landed(spark, folder):
    return (
        tables.archive_blobs(spark, folder),
        tables.archive_checksums(spark, folder),
        tables.card_entries(spark, folder),
        tables.set_entries(spark, folder),
    )


def log_rows(df):
    assert df.columns == ["report_name", "success", "row_count", "result_columns", "error"]
    return sorted((r["report_name"], r["success"], r["row_count"], tuple(r["result_columns"]), r["error"]) for r in df.collect())


def test_changed_faces_are_new_input(spark, tiny):
    entries = tables.card_entries(spark, tiny)
    emptied = entries.withColumn("faces", F.filter("faces", lambda _: F.lit(False)))
    assert jobs._input_digest(entries) == jobs._input_digest(entries.repartition(3)) != jobs._input_digest(emptied)


def test_schema_check_finds_missing_and_wrong_columns(spark, tiny):
    wh = Warehouse.from_folder(spark, tiny)
    core = dict(wh.core)
    # Made up for the test: mana values stored as text, and a table without its key column.
    core["card_faces"] = core["card_faces"].withColumn("mana_value", F.col("mana_value").cast("string"))
    core["keywords"] = core["keywords"].drop("keyword")
    del core["sets"]
    found = sorted(quality.schema_violations(core, schemas.CORE), key=repr)
    assert found == sorted([
        ("card_faces", "mana_value", "wrong_type", "bigint", "string"),
        ("keywords", "keyword", "missing_column", "string", None),
        ("sets", None, "missing_table", None, None),
    ], key=repr)
    assert quality.schema_violations(dict(wh.core), schemas.CORE) == []
