"""Ready-to-run jobs, streams and analyses over a catalog folder.

Like `design_queries`, each function takes a SparkSession and the folder of landed tables and
returns a DataFrame. Jobs that write output put it in a fresh folder under the session's shared
folder (spark.checkpoint.dir), so they never touch their inputs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grimoire import schemas
from grimoire.operators import catalog, insights, learning, reports, staging
from grimoire.plans import incremental, jobs
from grimoire.plans.warehouse import Warehouse
from grimoire.session import ensure_checkpoint_dir, run_folder
from grimoire.sources import archives, layers, tables
from grimoire.streaming import catalog_stream, deliveries, set_profile


PREVIEW_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("face_index", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("colors", T.StringType()),
    ]
)


def _prepare(spark: SparkSession, label: str) -> str:
    ensure_checkpoint_dir(spark)
    return run_folder(spark, label)


# Archives ---------------------------------------------------------------------------------------
def verify_checksums(spark: SparkSession, folder: str) -> DataFrame:
    blobs, sums = tables.archive_blobs(spark, folder), tables.archive_checksums(spark, folder)
    return archives.verify_checksums(blobs, sums)


def decompress_archives(spark: SparkSession, folder: str) -> DataFrame:
    return archives.decompress_archives(tables.archive_blobs(spark, folder))


def source_provenance(spark: SparkSession, folder: str) -> DataFrame:
    return archives.source_provenance(tables.archive_blobs(spark, folder), tables.archive_checksums(spark, folder))


def read_cards_json(spark: SparkSession, folder: str) -> DataFrame:
    docs = archives.decompress_archives(tables.archive_blobs(spark, folder))
    cards = archives.read_cards_json(docs)
    first = F.get(F.col("faces"), 0)
    return cards.select(
        "path",
        "card_key",
        F.coalesce(F.array_size("faces"), F.lit(0)).cast("bigint").alias("face_count"),
        first.getField("name").alias("face0_name"),
        first.getField("printings").alias("face0_printings"),
    )


def read_sets_json(spark: SparkSession, folder: str) -> DataFrame:
    docs = archives.decompress_archives(tables.archive_blobs(spark, folder))
    return archives.read_sets_json(docs).select("path", *schemas.columns(schemas.SET_RECORD))


def ingest_archives(spark: SparkSession, folder: str) -> DataFrame:
    out = _prepare(spark, "ingest")
    return jobs.ingest_archives(spark, tables.archive_blobs(spark, folder), tables.archive_checksums(spark, folder), out)


# Sets --------------------------------------------------------------------------------------------
def set_hierarchy_roots(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return insights.set_hierarchy_roots(tables.set_entries(spark, folder))


# Scope, staging and core jobs -------------------------------------------------------------------
def scope_filter_catalog(spark: SparkSession, folder: str) -> DataFrame:
    out = _prepare(spark, "scope")
    return jobs.scope_filter_catalog(spark, tables.card_entries(spark, folder), tables.set_entries(spark, folder), out)


def write_filtered_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write kept cards and sets as JSON Lines and read the cards back."""
    out = _prepare(spark, "filtered")
    jobs.scope_filter_catalog(spark, tables.card_entries(spark, folder), tables.set_entries(spark, folder), out)
    cards = jobs.read_kept_cards(spark, out)
    return cards.select(
        "card_key",
        F.coalesce(F.array_size("faces"), F.lit(0)).cast("bigint").alias("face_count"),
        F.get(F.col("faces"), 0).getField("printings").alias("face0_printings"),
    )


def _staging_folder(spark: SparkSession, folder: str) -> str:
    root = _prepare(spark, "warehouse")
    jobs.scope_filter_catalog(spark, tables.card_entries(spark, folder), tables.set_entries(spark, folder), f"{root}/scope")
    jobs.build_staging_layer(spark, f"{root}/scope", f"{root}/staging")
    return root


def build_staging_layer(spark: SparkSession, folder: str) -> DataFrame:
    root = _prepare(spark, "warehouse")
    jobs.scope_filter_catalog(spark, tables.card_entries(spark, folder), tables.set_entries(spark, folder), f"{root}/scope")
    return jobs.build_staging_layer(spark, f"{root}/scope", f"{root}/staging")


def write_parquet_layer(spark: SparkSession, folder: str) -> DataFrame:
    out = _prepare(spark, "layer")
    wh = Warehouse.from_folder(spark, folder)
    return layers.write_parquet_layer(spark, {n: staging.contract_view(n, df) for n, df in wh.staging.items()}, out)


def read_parquet_layer(spark: SparkSession, folder: str) -> DataFrame:
    root = _staging_folder(spark, folder)
    names = list(schemas.STAGING)
    layers.read_parquet_layer(spark, f"{root}/staging/tables", schemas.STAGING)
    return layers.layer_inventory(spark, f"{root}/staging/tables", names)


def build_core_layer(spark: SparkSession, folder: str) -> DataFrame:
    root = _staging_folder(spark, folder)
    return jobs.build_core_layer(spark, f"{root}/staging", f"{root}/core")


def preview_csv(spark: SparkSession, folder: str) -> DataFrame:
    out = _prepare(spark, "preview")
    faces = Warehouse.from_folder(spark, folder).core["card_faces"].select("card_id", "face_index", "name", "colors")
    layers.write_preview_csv(faces, ["card_id", "face_index"], out, 100)
    return layers.read_preview_csv(spark, out, PREVIEW_SCHEMA).orderBy("card_id", "face_index")


def publish_semantic_layer(spark: SparkSession, folder: str) -> DataFrame:
    root = _staging_folder(spark, folder)
    jobs.build_core_layer(spark, f"{root}/staging", f"{root}/core")
    return jobs.publish_semantic_layer(spark, f"{root}/core")


def run_design_reports(spark: SparkSession, folder: str) -> DataFrame:
    root = _staging_folder(spark, folder)
    jobs.build_core_layer(spark, f"{root}/staging", f"{root}/core")
    return jobs.run_design_reports(spark, f"{root}/core", f"{root}/reports")


def full_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    root = _prepare(spark, "refresh")
    return jobs.full_warehouse_refresh(
        spark,
        tables.archive_blobs(spark, folder),
        tables.archive_checksums(spark, folder),
        tables.card_entries(spark, folder),
        tables.set_entries(spark, folder),
        root,
    )


def release_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse of successive catalog releases, from their archives and sidecars."""
    blobs = tables.read_table(spark, folder, "release_archives")
    return jobs.release_warehouse_refresh(spark, blobs, tables.read_table(spark, folder, "release_checksums"), _prepare(spark, "releases"))


def incremental_core_refresh(
    spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """What the entries landed since a point in time change in core tables built before it."""
    root = _prepare(spark, "core-state")
    entries, sets = tables.card_entries(spark, folder), tables.set_entries(spark, folder)
    incremental.build_core_state(entries.where(F.col("landed_at") < F.lit(since)), sets, root)
    incremental.refresh_core_state(entries, sets, root, since, refresh=1)
    return incremental.core_changes(spark, root, refresh=1)


# Streams ----------------------------------------------------------------------------------------
def _landed_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A file stream over one landed table (its file name as a one-file pattern)."""
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_catalog_latest(spark: SparkSession, folder: str) -> DataFrame:
    root = _prepare(spark, "catalog-stream")
    q = catalog_stream.start_catalog_stream(
        _landed_stream(spark, folder, "card_entries", schemas.CARD_ENTRIES), f"{root}/catalog", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return catalog.read_catalog(spark, f"{root}/catalog").select(
        "card_key", "archive_name", "data_date", "landed_at", "version_count"
    )


LANDING_FOLDERS = ("card_entries", "card_backfill", "card_corrections")


def _all_landings(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the three landing folders together."""
    first, *others = (spark.read.schema(schemas.CARD_ENTRIES).parquet(f"{folder}/{name}.parquet") for name in LANDING_FOLDERS)
    for rows in others:
        first = first.unionByName(rows)
    return first


def stream_catalog_latest_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One catalog kept by a stream per landing folder, checked against the merge of all rows."""
    root = _prepare(spark, "landings-stream")
    for name in LANDING_FOLDERS:
        rows = _landed_stream(spark, folder, name, schemas.CARD_ENTRIES)
        catalog_stream.start_catalog_stream(rows, f"{root}/catalog", f"{root}/checkpoint-{name}").awaitTermination()
    columns = ["card_key", "archive_name", "data_date", "landed_at", "version_count"]
    kept = catalog.late_versions(spark, f"{root}/catalog").select(*columns, "late_versions").checkpoint()
    merged = catalog.catalog_snapshot(_all_landings(spark, folder)).select(*columns).checkpoint()
    different = kept.select(*columns).exceptAll(merged).union(merged.exceptAll(kept.select(*columns)))
    if not different.isEmpty():
        raise RuntimeError(f"the streamed catalog differs from the merge of all rows: {different.first()}")
    return kept


def catalog_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.change_log(_all_landings(spark, folder))


def stream_landing_volume(spark: SparkSession, folder: str) -> DataFrame:
    root = _prepare(spark, "landing-stream")
    q = catalog_stream.start_landing_volume_stream(
        _landed_stream(spark, folder, "card_entries", schemas.CARD_ENTRIES), f"{root}/parts", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return catalog_stream.landing_volume(spark, f"{root}/parts")


def stream_set_design_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The set profile kept by a stream over all landing folders."""
    root = _prepare(spark, "profile-stream")
    rows = reduce(DataFrame.unionByName, [_landed_stream(spark, folder, name, schemas.CARD_ENTRIES) for name in LANDING_FOLDERS])
    sets = tables.set_entries(spark, folder)
    set_profile.start_set_profile_stream(rows, sets, f"{root}/profile", f"{root}/checkpoint").awaitTermination()
    return set_profile.read_set_profile(spark, sets, f"{root}/profile")


def stream_delivery_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each archive's deliveries, found by a stream over the landed entries."""
    root = _prepare(spark, "delivery-stream")
    rows = _landed_stream(spark, folder, "card_entries", schemas.CARD_ENTRIES)
    deliveries.start_delivery_stream(rows, f"{root}/deliveries", f"{root}/checkpoint").awaitTermination()
    return deliveries.read_deliveries(spark, f"{root}/deliveries")


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = _prepare(spark, "archive-stream")
    q = catalog_stream.start_archive_ingest_stream(
        _landed_stream(spark, folder, "archive_blobs", schemas.ARCHIVE_BLOBS),
        tables.archive_checksums(spark, folder),
        f"{root}/out",
        f"{root}/checkpoint",
    )
    q.awaitTermination()
    catalog_stream.verify_waiting_archives(
        spark, tables.archive_blobs(spark, folder), tables.archive_checksums(spark, folder), f"{root}/out"
    )
    return catalog_stream.ingested_archives(spark, f"{root}/out")


# Analyses ---------------------------------------------------------------------------------------
def mechanic_period_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.from_folder(spark, folder)
    return insights.mechanic_period_trend(wh.design, wh.mechanics)


def legal_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    return insights.legal_format_profile(Warehouse.from_folder(spark, folder).core["cards"])


def approx_mechanic_cards(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_mechanic_cards(Warehouse.from_folder(spark, folder).mechanics)


def approx_text_token_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_text_token_quantiles(Warehouse.from_folder(spark, folder).design)


def card_color_classifier(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.from_folder(spark, folder)
    return learning.card_color_classifier(wh.design, wh.core["card_faces"], wh.core["keywords"])


def set_size_outliers(spark: SparkSession, folder: str, least_cards: int = 50) -> DataFrame:
    """Design outliers among sets with enough cards to judge, from the large and the small sets."""
    ensure_checkpoint_dir(spark)
    small_cards = spark.read.schema(schemas.CARD_ENTRIES).parquet(f"{folder}/small_set_cards.parquet")
    small_sets = spark.read.schema(schemas.SET_RECORD).parquet(f"{folder}/small_sets.parquet")
    wh = Warehouse(
        tables.card_entries(spark, folder).unionByName(small_cards), tables.set_entries(spark, folder).unionByName(small_sets)
    )
    return reports.set_size_outliers(wh.set_profile, least_cards)


def mechanic_pairs(spark: SparkSession, folder: str) -> DataFrame:
    core = Warehouse.from_folder(spark, folder).core
    return insights.mechanic_pairs(core["keywords"], core["cards"])


def complexity_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return insights.complexity_drivers(Warehouse.from_folder(spark, folder).design)


def set_reprint_profile(spark: SparkSession, folder: str) -> DataFrame:
    core = Warehouse.from_folder(spark, folder).core
    return insights.set_reprint_profile(core["cards"], core["sets"])


def set_design_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return learning.set_design_clusters(Warehouse.from_folder(spark, folder).set_profile)
