"""The design profile of every set, kept current while card entries land.

The folder holds, by batch:
  catalog/  the landed entries, merged as in `operators.catalog`;
  changed/  ids of the cards that the batch brought entries of;
  cards/    what each of these cards adds to each of its sets from then on;
  sets/     the new totals of the sets that changed.
A batch takes its cards' former parts out of the totals and puts the new ones in, so a card leaves the sets that it
no longer names. Of a card or set, the last batch that lists it counts. A batch reads only earlier
batches and replaces its own output, so running it again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from grimoire.functions import slug
from grimoire.operators import catalog, views
from grimoire.plans.warehouse import Warehouse
from grimoire.sources import layers

_SUMS = ", ".join(f"{c} bigint" for c in views.PROFILE_SUMS)
_TABLES = {
    "changed": "card_id string, batch_id bigint",
    "cards": f"card_id string, set_id string, {_SUMS}, batch_id bigint",
    "sets": f"set_id string, {_SUMS}, batch_id bigint",
}


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return layers.read_or_empty(spark, f"{folder}/{name}", T.StructType.fromDDL(_TABLES[name]))


def _written(rows: DataFrame, folder: str, name: str, batch_id: int) -> DataFrame:
    path = f"{folder}/{name}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in views.PROFILE_SUMS])


def _latest_sets(totals: DataFrame) -> DataFrame:
    row = F.struct(*views.PROFILE_SUMS)
    return totals.groupBy("set_id").agg(F.max_by(row, "batch_id").alias("row")).select("set_id", "row.*")


def update_set_profile(batch: DataFrame, set_records: DataFrame, folder: str, batch_id: int) -> None:
    """Take one batch of landed entries into the profile at `folder`. Batches are numbered in order."""
    spark = batch.sparkSession
    earlier = F.col("batch_id") < batch_id
    catalog.upsert_catalog(batch, f"{folder}/catalog", batch_id)
    changed = _written(batch.select(slug(F.col("card_key")).alias("card_id")).distinct(), folder, "changed", batch_id)

    entries = catalog.stored_entries(spark, f"{folder}/catalog").withColumn("card_id", slug(F.col("card_key")))
    warehouse = Warehouse(entries.join(changed, "card_id", "left_semi").drop("card_id"), set_records)
    sums = _summed(views.set_card_sums(warehouse.core["cards"], warehouse.design), "card_id", "set_id")
    now = _written(sums, folder, "cards", batch_id)

    last = _read(spark, folder, "changed").where(earlier).join(changed, "card_id", "left_semi").groupBy("card_id").agg(F.max("batch_id").alias("batch_id"))
    before = _read(spark, folder, "cards").where(earlier).join(last, ["card_id", "batch_id"], "left_semi")
    removed = before.select("set_id", *[(-F.col(c)).alias(c) for c in views.PROFILE_SUMS])
    change = _summed(now.select("set_id", *views.PROFILE_SUMS).union(removed), "set_id")
    change = change.where(" or ".join(f"{c} <> 0" for c in views.PROFILE_SUMS))
    known = _latest_sets(_read(spark, folder, "sets").where(earlier)).join(change, "set_id", "left_semi")
    _written(_summed(known.union(change), "set_id"), folder, "sets", batch_id)


def start_set_profile_stream(
    entries_stream: DataFrame, set_records: DataFrame, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the profile at `folder` up to date with a stream of landed entries.

    Several landing folders are one stream, the union of theirs, so that their batches have one order.
    """
    writer = entries_stream.writeStream.foreachBatch(
        lambda batch, batch_id: update_set_profile(batch, set_records, folder, batch_id)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_set_profile(spark: SparkSession, set_records: DataFrame, folder: str) -> DataFrame:
    """The profile of every set with cards, as of the last batch."""
    totals = _latest_sets(_read(spark, folder, "sets")).where("cards > 0")
    sets = Warehouse(catalog.stored_entries(spark, f"{folder}/catalog"), set_records).core["sets"]
    return views.set_profile_of_sums(totals, sets)
