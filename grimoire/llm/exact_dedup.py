"""Exact duplicates through an extendible-hash index of text contents on shared files.

Every distinct text gets one index entry under a 64-bit key. The key's leading bits select a slot
of the directory; a bucket holding more than `capacity` entries is split by one more bit, which
doubles the directory, until every bucket fits. A bucket is one folder of the index, written by the
tasks that own its key range. Entries that share a key are chained in it and told apart by their
bytes. Copies are combined before they are shuffled, so a text that makes up a third of all rows
costs one row per task.

A null text equals an empty one. Rows that repeat a doc_id are judged one by one; of several rows
with the largest doc_id, remove_copies keeps one. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm.tables import documents, saved
from grimoire.session import run_folder


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_entries(docs: DataFrame) -> DataFrame:
    """One entry per distinct text: content_key, text_sha256, keep_id (largest doc_id), group_size.

    Grouping by key and text compares whole texts, so a shared key never merges two of them.
    """
    return (
        docs.select("doc_id", _text().alias("text"))
        .groupBy(F.xxhash64("text").alias("content_key"), "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def directory(entries: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """slot → bucket: each slot's bucket is its shortest key prefix with at most `capacity` entries.

    Has at most 2**max_depth rows. A bucket is named by its first slot, so names follow key order.
    """
    slots = entries.groupBy(_slot(max_depth).alias("slot")).count()
    levels = slots.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    first = F.expr(f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)")
    levels = levels.withColumn("bucket", first)
    fitting = (
        levels.groupBy("depth", "bucket")
        .agg(F.sum("count").alias("entries"))
        .where((F.col("entries") <= capacity) | (F.col("depth") == max_depth))
    )
    return (
        levels.join(fitting, ["depth", "bucket"])
        .groupBy("slot")
        .agg(F.min_by("bucket", "depth").alias("bucket"))
    )


def _slot(max_depth: int) -> Column:
    return F.shiftrightunsigned("content_key", 64 - max_depth)


def build_index(docs: DataFrame, capacity: int = 1_000_000, max_depth: int = 14) -> DataFrame:
    """Write the index of docs' texts to the shared folder, one folder per bucket, and read it."""
    spark = docs.sparkSession
    entries = saved(text_entries(docs), "text-entries")
    # The directory is bounded by its depth: 16,384 rows of two longs at depth 14.
    owned = entries.withColumn("slot", _slot(max_depth)).join(
        F.broadcast(directory(entries, capacity, max_depth)), "slot"
    )
    folder = run_folder(spark, "text-index")
    (
        owned.drop("slot")
        .repartitionByRange("bucket", "content_key")
        .sortWithinPartitions("bucket", "content_key")
        .write.partitionBy("bucket")
        .parquet(folder)
    )
    return spark.read.schema("content_key long, text_sha256 string, keep_id long, group_size long, bucket long").parquet(folder)


def exact_duplicates(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    index = build_index(docs, capacity).drop("bucket")
    keys = docs.select("doc_id", F.xxhash64(_text()).alias("content_key"), F.sha2(_text(), 256).alias("text_sha256"))
    return keys.join(index, ["content_key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def remove_copies(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """docs with one row per distinct text, that of the largest doc_id; all columns stay."""
    winners = build_index(docs, capacity).select("content_key", "text_sha256", "keep_id")
    rows = docs.select(
        F.struct("*").alias("document"),
        F.xxhash64(_text()).alias("content_key"),
        F.sha2(_text(), 256).alias("text_sha256"),
        F.col("doc_id").alias("keep_id"),
    )
    same = [rows[c].eqNullSafe(winners[c]) for c in ("content_key", "text_sha256", "keep_id")]
    kept = rows.join(winners, same[0] & same[1] & same[2], "left_semi")
    return kept.dropDuplicates(["content_key", "text_sha256", "keep_id"]).select("document.*")


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text exactly, and which copy stays."""
    return exact_duplicates(documents(spark, folder))
