"""Continuous maintenance of the catalog and landing monitors over streams of landed data.

Every stream writes through `foreachBatch` into tables keyed by the micro-batch id, so a
batch that is replayed after a failure replaces its own output instead of adding to it, and
the checkpoint location lets a stopped stream resume where it left off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grimoire.operators import catalog
from grimoire.sources import archives

MICROS_PER_DAY = 86_400_000_000


def start_catalog_stream(
    entries_stream: DataFrame, catalog_folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert every micro-batch of landed entries into the catalog at `catalog_folder`.

    Batches are stored under the query's own id, which lives in its checkpoint: several streams may
    feed one catalog, and a stream that starts over with a new checkpoint replaces nothing.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        catalog.upsert_catalog(batch, catalog_folder, batch_id, source=f"stream-{query}")

    writer = entries_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def is_late(landed_at: Column, data_date: Column, grace_days: int = 7) -> Column:
    """Landed more than `grace_days` after the end of the declared data day; an unparseable
    or missing data date is never late."""
    day = F.when(data_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(data_date, "yyyy-MM-dd"))
    limit = (F.unix_date(day).cast("bigint") + F.lit(1 + grace_days)) * F.lit(MICROS_PER_DAY)
    return F.coalesce(F.unix_micros(landed_at) > limit, F.lit(False))


def landing_volume_partials(batch: DataFrame) -> DataFrame:
    """Per (landing day, archive, card key): rows and late rows of one batch."""
    return batch.groupBy(
        landing_day(F.col("landed_at")).alias("landing_day"), "archive_name", "card_key"
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_late(F.col("landed_at"), F.col("data_date"))).alias("late"),
    )


def _write_batch_partials(df: DataFrame, folder: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(folder)
    )


def start_landing_volume_stream(
    entries_stream: DataFrame, parts_folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write per-batch partial landing counts; `landing_volume` combines them."""
    writer = entries_stream.writeStream.foreachBatch(
        lambda batch, batch_id: _write_batch_partials(landing_volume_partials(batch), parts_folder, batch_id)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_volume(spark: SparkSession, parts_folder: str) -> DataFrame:
    """Entries, distinct card keys and late entries per landing day and archive."""
    parts = spark.read.parquet(parts_folder)
    per_key = parts.groupBy("landing_day", "archive_name", "card_key").agg(
        F.sum("entries").alias("entries"), F.sum("late").alias("late")
    )
    return per_key.groupBy("landing_day", "archive_name").agg(
        F.sum("entries").cast("bigint").alias("entry_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.sum("late").cast("bigint").alias("late_entries"),
    )


def start_archive_ingest_stream(
    blobs_stream: DataFrame, checksums: DataFrame, out_folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Verify, decode and record provenance of archives as they land.

    Each batch writes its provenance rows and verified documents under its batch id; only
    verified archives are decoded.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        records = archives.ingest_records(batch, checksums).checkpoint(eager=True)
        _write_batch_partials(records.select(*archives.INGEST_COLUMNS), f"{out_folder}/provenance", batch_id)
        _write_batch_partials(
            records.where(F.col("json").isNotNull()).select("path", "archive_name", "json"),
            f"{out_folder}/documents",
            batch_id,
        )

    writer = blobs_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def verify_waiting_archives(spark: SparkSession, blobs: DataFrame, checksums: DataFrame, out_folder: str) -> None:
    """Take up archives that the ingest stream left unverified and whose sidecar has landed since.

    Only archives with a sidecar not seen before are read again. Their rows go under a batch id below
    zero, documents first, so a run that stopped between the two replaces its own documents.
    """
    seen = spark.read.parquet(f"{out_folder}/provenance")
    verified = seen.where("sha256_verified").select("path")
    sidecars = archives.sidecar_hashes(checksums.where(F.col("path").endswith(".sha256"))).alias("s")
    known = (F.col("s.archive_path") == F.col("p.path")) & (F.col("s.expected") == F.col("p.expected_sha256"))
    news = sidecars.join(seen.alias("p"), known, "left_anti").select(F.col("archive_path").alias("path"))
    waiting = seen.select("path").join(verified, "path", "left_anti").join(news, "path", "left_semi")
    records = archives.ingest_records(blobs.join(waiting, "path", "left_semi"), checksums).checkpoint(eager=True)
    batch_id = min(0, seen.agg(F.min("batch_id")).first()[0] or 0) - 1
    documents = records.where(F.col("json").isNotNull()).select("path", "archive_name", "json")
    _write_batch_partials(documents, f"{out_folder}/documents", batch_id)
    _write_batch_partials(records.select(*archives.INGEST_COLUMNS), f"{out_folder}/provenance", batch_id)


def ingested_archives(spark: SparkSession, out_folder: str) -> DataFrame:
    """One provenance row per archive path seen by the ingest stream: a verified one if there is any,
    else the one recorded with a sidecar."""
    prov = spark.read.parquet(f"{out_folder}/provenance")
    row = F.struct(*archives.INGEST_COLUMNS)
    best = F.struct("sha256_verified", F.col("expected_sha256").isNotNull(), -F.col("batch_id"), "expected_sha256")
    return prov.groupBy("path").agg(F.max_by(row, best).alias("row")).select("row.*")
