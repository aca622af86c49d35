"""Readers for the landed input tables of a catalog folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grimoire import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def card_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed catalog entries (card_key, archive_name, data_date, data_version, landed_at, faces)."""
    return read_table(spark, folder, "card_entries").select(*schemas.columns(schemas.CARD_ENTRIES))


def set_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed set records, one per row, as the set-list feed gives them."""
    return read_table(spark, folder, "set_entries").select(*schemas.columns(schemas.SET_RECORD))


def archive_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Binary-file listing of landed archives (path, modificationTime, length, content)."""
    return read_table(spark, folder, "archive_blobs").select(*schemas.columns(schemas.ARCHIVE_BLOBS))


def archive_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Text listing of checksum sidecars (path, value)."""
    return read_table(spark, folder, "archive_checksums").select("path", "value")
