"""Deliveries: runs of an archive's entries that land close together, found while they arrive.

The folder holds, by batch:
  landings/    the batch's entries as archive, card key, time and count;
  deliveries/  deliveries that the batch added or changed, and those that it merged into others (`merged`).
A late entry may extend a delivery, join two or form its own; of each delivery, the last batch that lists it
counts. Only deliveries that a batch touches are written and counted again. No entry is ever too late. A
batch reads only earlier batches and replaces its own output, so running it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from grimoire.sources import layers

_SPAN = "archive_name string, delivery_start timestamp, delivery_end timestamp, entry_count bigint"
_LANDINGS = "archive_name string, card_key string, landed_at timestamp, entries bigint, batch_id bigint"
_DELIVERIES = f"{_SPAN}, distinct_keys bigint, merged boolean, batch_id bigint"
_KEY = ["archive_name", "delivery_start"]


def _joined(spans: DataFrame, gap_hours: float, *within: str) -> DataFrame:
    """spans of each archive (and `within`) with those less than the gap apart made one."""
    order = Window.partitionBy("archive_name", *within).orderBy("delivery_start", "delivery_end")
    reached = F.max("delivery_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("delivery_start") - F.unix_micros(reached) >= int(gap_hours * 3_600_000_000)
    numbered = spans.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("n", F.sum("apart").over(order))
    return numbered.groupBy("archive_name", *within, "n").agg(
        F.min("delivery_start").alias("delivery_start"), F.max("delivery_end").alias("delivery_end"), F.sum("entry_count").alias("entry_count")
    ).drop("n", *within)


def _current(deliveries: DataFrame) -> DataFrame:
    row = F.struct("delivery_end", "entry_count", "distinct_keys", "merged")
    return deliveries.groupBy(*_KEY).agg(F.max_by(row, "batch_id").alias("row")).select(*_KEY, "row.*").where("not merged").drop("merged")


def update_deliveries(batch: DataFrame, folder: str, batch_id: int, gap_hours: float = 24) -> None:
    """Take one batch of landed entries into the deliveries at `folder`. Batches are numbered in order."""
    spark = batch.sparkSession
    landed = batch.groupBy("archive_name", "card_key", "landed_at").agg(F.count(F.lit(1)).alias("entries"))
    landed.write.mode("overwrite").parquet(f"{folder}/landings/batch_id={batch_id}")
    landings = spark.read.schema(_LANDINGS).parquet(f"{folder}/landings").where(F.col("batch_id") <= batch_id)
    times = landings.where(F.col("batch_id") == batch_id).select(
        "archive_name", F.col("landed_at").alias("delivery_start"), F.col("landed_at").alias("delivery_end"), F.col("entries").alias("entry_count")
    )
    # Day by day first, so that an archive with a large share of the entries is spread over tasks.
    added = _joined(times.withColumn("day", F.floor(F.unix_micros("delivery_start") / 86_400_000_000)), gap_hours, "day")
    stored = layers.read_or_empty(spark, f"{folder}/deliveries", T.StructType.fromDDL(_DELIVERIES)).where(F.col("batch_id") < batch_id)
    known = _current(stored).join(added.select("archive_name").distinct(), "archive_name", "left_semi").checkpoint()
    columns = [x.split()[0] for x in _SPAN.split(", ")]
    now = _joined(known.select(*columns).union(added.select(*columns)), gap_hours)
    touched = now.join(known, columns, "left_anti").checkpoint()

    inside = (F.col("l.archive_name") == F.col("t.archive_name")) & F.col("landed_at").between(F.col("delivery_start"), F.col("delivery_end"))
    keys = landings.alias("l").join(touched.alias("t"), inside).select("t.archive_name", "delivery_start", "card_key").distinct()
    counted = touched.join(keys.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("distinct_keys")), _KEY)
    gone = known.join(now, _KEY, "left_anti").select(*columns, "distinct_keys", F.lit(True).alias("merged"))
    changes = counted.select(*columns, "distinct_keys", F.lit(False).alias("merged")).union(gone)
    changes.write.mode("overwrite").parquet(f"{folder}/deliveries/batch_id={batch_id}")


def start_delivery_stream(
    entries_stream: DataFrame, folder: str, checkpoint: str, gap_hours: float = 24, available_now: bool = True
) -> StreamingQuery:
    """Keep the deliveries at `folder` up to date with a stream of landed entries."""
    writer = entries_stream.writeStream.foreachBatch(
        lambda batch, batch_id: update_deliveries(batch, folder, batch_id, gap_hours)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery as of the last batch: archive_name, start, end, entry_count and distinct_keys."""
    return _current(layers.read_or_empty(spark, f"{folder}/deliveries", T.StructType.fromDDL(_DELIVERIES)))
