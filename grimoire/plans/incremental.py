"""Core tables kept up to date by appending, card by card.

The folder holds one table per core table, partitioned by refresh number, and `changed`, the card
ids that each refresh replaces. A card's rows are those of the last refresh that lists its id. A
refresh therefore writes only the cards that new entries affect. It counts once its list of ids is
written, which happens last, so a stopped one can simply run again under the same number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grimoire import schemas
from grimoire.functions import slug
from grimoire.operators import quality
from grimoire.operators.catalog import content_digest
from grimoire.plans.jobs import SchemaGateError
from grimoire.plans.warehouse import Warehouse
from grimoire.session import run_folder

#: The column that holds the card id, by core table.
CARD_ID = {"cards": "id", "card_faces": "card_id", "keywords": "card_id", "types": "card_id"}


def _write(tables: dict[str, DataFrame], changed: DataFrame, folder: str, refresh: int) -> None:
    if violations := quality.schema_violations(tables, {name: schemas.CORE[name] for name in tables}):
        raise SchemaGateError(f"core schema check failed: {violations}")
    for name, df in tables.items():
        df.select(*schemas.columns(schemas.CORE[name])).write.mode("overwrite").parquet(f"{folder}/{name}/refresh={refresh}")
    changed.write.mode("overwrite").parquet(f"{folder}/changed/refresh={refresh}")


def _core(entries: DataFrame, set_records: DataFrame) -> dict[str, DataFrame]:
    """The core tables of the entries.

    All of them read the merged catalog, so it is written to the shared folder first and merged only once.
    """
    warehouse = Warehouse(entries, set_records)
    merged = warehouse.kept_cards
    written = run_folder(entries.sparkSession, "merged-cards")
    merged.write.parquet(written)
    warehouse.kept_cards = entries.sparkSession.read.schema(merged.schema).parquet(written)
    return warehouse.core


def build_core_state(entries: DataFrame, set_records: DataFrame, folder: str) -> None:
    """Write the core tables of all entries as refresh 0."""
    _write(_core(entries, set_records), entries.select(slug(F.col("card_key")).alias("id")).distinct(), folder, 0)


def refresh_core_state(entries: DataFrame, set_records: DataFrame, folder: str, since: dt.datetime, refresh: int) -> None:
    """Bring the tables at `folder` up to date with the entries landed at or after `since`.

    `entries` are all landed ones: a card's current entry may be an older one, and card keys may share
    an id. The set records must be those of the first build, as they date the cards of all refreshes.
    """
    ids = entries.withColumn("id", slug(F.col("card_key")))
    changed = ids.where(F.col("landed_at") >= F.lit(since)).select("id").distinct()
    core = _core(ids.join(changed, "id", "left_semi").drop("id"), set_records)
    _write({name: core[name] for name in CARD_ID}, changed, folder, refresh)


def _changed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("id string, refresh int").parquet(f"{folder}/changed")


def read_core_state(spark: SparkSession, folder: str, refresh: int) -> dict[str, DataFrame]:
    """The core tables as they were after the given refresh."""
    last = _changed(spark, folder).where(F.col("refresh") <= refresh).groupBy("id").agg(F.max("refresh").alias("refresh"))
    tables = {"sets": spark.read.schema(schemas.CORE["sets"]).parquet(f"{folder}/sets/refresh=0")}
    for name, key in CARD_ID.items():
        declared = schemas.CORE[name]
        rows = spark.read.schema(T.StructType([*declared.fields, T.StructField("refresh", T.IntegerType())])).parquet(f"{folder}/{name}")
        current = (rows[key] == last["id"]) & (rows["refresh"] == last["refresh"])
        tables[name] = rows.join(last, current, "left_semi").select(*schemas.columns(declared))
    return tables


def _row_digest(df: DataFrame) -> Column:
    """Digest of a whole row in which the order of map entries doesn't count."""
    values = {
        f.name: F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, T.MapType) else F.col(f.name)
        for f in df.schema.fields
    }
    return content_digest(**values)


def core_changes(spark: SparkSession, folder: str, refresh: int) -> DataFrame:
    """Per core table the rows before and after a refresh, and how many it removed and added."""
    before, after = (read_core_state(spark, folder, n) for n in (refresh - 1, refresh))
    result = None
    for name in schemas.CORE:
        sides = [df[name].select(_row_digest(df[name]).alias("row"), F.lit(n).alias("n_before"), F.lit(1 - n).alias("n_after"))
                 for df, n in ((before, 1), (after, 0))]
        rows = sides[0].union(sides[1]).groupBy("row").agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
        gained = F.col("n_after") - F.col("n_before")
        counts = {
            "rows_before": F.col("n_before"), "rows_removed": F.greatest(-gained, F.lit(0)),
            "rows_added": F.greatest(gained, F.lit(0)), "rows_after": F.col("n_after"),
        }
        part = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in counts.items()])
        part = part.select(F.lit(name).alias("table_name"), *counts)
        result = part if result is None else result.union(part)
    return result
