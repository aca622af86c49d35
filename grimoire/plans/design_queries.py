"""Ready-to-run queries over a catalog folder, one function per published relation.

Each function takes a SparkSession and the folder holding the landed tables
(card_entries.parquet, set_entries.parquet, ...) and returns a DataFrame with the relation's
published columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire import schemas
from grimoire.operators import catalog, core, quality, reports, scope, staging, views
from grimoire.plans import jobs
from grimoire.plans.warehouse import Warehouse
from grimoire.session import ensure_checkpoint_dir, run_folder
from grimoire.sources import tables


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


# Catalog merge and audits -------------------------------------------------------------------
def catalog_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every landed entry into a fresh catalog table and return its current rows."""
    ensure_checkpoint_dir(spark)
    out = run_folder(spark, "catalog")
    catalog.upsert_catalog(tables.card_entries(spark, folder), out, batch_id=0)
    return catalog.read_catalog(spark, out).select(
        "card_key", "archive_name", "data_date", "landed_at", "version_count"
    )


def version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.version_conflicts(tables.card_entries(spark, folder))


def slug_ids(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.slug_ids(tables.card_entries(spark, folder))


def slug_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.slug_collisions(tables.card_entries(spark, folder))


# Scope ------------------------------------------------------------------------------------------
def _flag(spark: SparkSession, folder: str, name: str, holds: Callable[[Column], Column]) -> DataFrame:
    return catalog.latest(tables.card_entries(spark, folder), holds(F.col("faces")).alias(name))


def flag_funny(spark: SparkSession, folder: str) -> DataFrame:
    return _flag(spark, folder, "is_funny", scope.is_funny)


def flag_excluded_layout(spark: SparkSession, folder: str) -> DataFrame:
    return _flag(spark, folder, "has_excluded_layout", scope.has_excluded_layout)


def flag_excluded_type(spark: SparkSession, folder: str) -> DataFrame:
    return _flag(spark, folder, "has_excluded_type", scope.has_excluded_type)


def flag_paper_legal(spark: SparkSession, folder: str) -> DataFrame:
    return _flag(spark, folder, "is_paper_legal", scope.is_paper_legal)


def flag_unset_only(spark: SparkSession, folder: str) -> DataFrame:
    return _flag(spark, folder, "is_unset_only", scope.is_unset_only)


def filter_cards(spark: SparkSession, folder: str) -> DataFrame:
    return scope.card_reasons(tables.card_entries(spark, folder))


def filter_sets(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).classified_sets.select("code", "name", "type", "isOnlineOnly", "exclusion_reason", "kept")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit counts and rule lists; also written as one JSON document under the shared folder."""
    wh = _wh(spark, folder)
    ensure_checkpoint_dir(spark)
    reasons = scope.card_reasons(tables.card_entries(spark, folder))
    audit = scope.filter_audit(reasons, wh.classified_sets).checkpoint()  # a dozen rows, used twice
    scope.audit_document(audit).coalesce(1).write.mode("overwrite").json(run_folder(spark, "audit"))
    return audit


# Staging ----------------------------------------------------------------------------------------
def _staged(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return staging.contract_view(table, _wh(spark, folder).staging[table])


def stg_cards(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "cards")


def stg_faces(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "faces")


def stg_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "keywords")


def stg_types(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "types")


def stg_sets(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "sets")


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return staging.fill_report(_wh(spark, folder).raw_staging)


def coerce_schema(spark: SparkSession, folder: str) -> DataFrame:
    return staging.coerce_report(_wh(spark, folder).raw_staging)


def canonical_sort(spark: SparkSession, folder: str) -> DataFrame:
    faces = _wh(spark, folder).staging["faces"].select("card_id", "face_index")
    return staging.with_row_positions(faces, ["card_id", "face_index"])


# Quality ----------------------------------------------------------------------------------------
def check_schema(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.check_schema(spark, {f"core_{k}": v for k, v in wh.core.items()}, quality.core_contracts())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_wh(spark, folder).raw_staging)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_wh(spark, folder).staging)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staging tables and their quality report, and return the report."""
    ensure_checkpoint_dir(spark)
    root = run_folder(spark, "quality")
    jobs.scope_filter_catalog(spark, tables.card_entries(spark, folder), tables.set_entries(spark, folder), f"{root}/scope")
    jobs.build_staging_layer(spark, f"{root}/scope", f"{root}/staging")
    return spark.read.parquet(f"{root}/staging/report/checks")


# Core -------------------------------------------------------------------------------------------
def _core_faces(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).core["card_faces"]


def face_numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _core_faces(spark, folder).select("card_id", "face_index", "power_num", "toughness_num", "loyalty_num", "defense_num")


def face_variable_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _core_faces(spark, folder).select(
        "card_id", "face_index", "power_is_variable", "toughness_is_variable", "loyalty_is_variable"
    )


def face_variable_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _core_faces(spark, folder).select("card_id", "face_index", "mana_cost", "mana_cost_is_variable")


def face_pt_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _core_faces(spark, folder).select("card_id", "face_index", "pt_ratio")


def face_color_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _core_faces(spark, folder).select(
        "card_id", "face_index", "is_colorless", "is_white", "is_blue", "is_black", "is_red", "is_green"
    )


def core_card_faces(spark: SparkSession, folder: str) -> DataFrame:
    return _core_faces(spark, folder).select(*schemas.columns(schemas.CORE["card_faces"]))


def core_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).core["keywords"]


def core_types(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).core["types"]


def core_sets(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).core["sets"]


def core_cards(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).core["cards"].select(*schemas.columns(schemas.CORE["cards"]))


def _card_ids(wh: Warehouse) -> DataFrame:
    return wh.staging["cards"].select(F.col("id").alias("card_id")).distinct()


def card_face_count(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return core.card_face_count(wh.staging["cards"], wh.core["card_faces"])


def card_text_metrics(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return core.card_text_metrics(wh.staging["cards"], wh.core["card_faces"])


def card_type_count(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return _card_ids(wh).join(core.type_rollup(wh.core["types"]).select("card_id", "type_count"), "card_id", "left")


def card_keyword_count(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    counts = core.keyword_rollup(wh.core["keywords"])
    return _card_ids(wh).join(counts, "card_id", "left").select(
        "card_id", F.coalesce(F.col("keyword_count"), F.lit(0).cast("bigint")).alias("keyword_count")
    )


def card_is_legendary(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    flags = core.type_rollup(wh.core["types"]).select("card_id", "is_legendary")
    return _card_ids(wh).join(flags, "card_id", "left").select(
        "card_id", F.coalesce(F.col("is_legendary"), F.lit(False)).alias("is_legendary")
    )


def card_legality(spark: SparkSession, folder: str) -> DataFrame:
    cards = _wh(spark, folder).staging["cards"]
    return cards.select("id", *core.legality_columns(F.col("legalities")))


def card_collection_sizes(spark: SparkSession, folder: str) -> DataFrame:
    cards = _wh(spark, folder).staging["cards"]
    return cards.select("id", *core.collection_size_columns())


def card_colors(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return _card_ids(wh).join(core.card_colors(wh.core["card_faces"]), "card_id", "left")


def card_first_printing(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return wh.core["cards"].select("id", "first_printing_set", "first_printing_date")


# Views ------------------------------------------------------------------------------------------
def card_type_flags(spark: SparkSession, folder: str) -> DataFrame:
    return views.card_type_flags(_wh(spark, folder).core["types"])


def complexity_score(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).design.select("card_id", "design_complexity_score")


def v_card_design_features(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).design


def v_creature_design_features(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).creatures


def v_color_mechanics(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).mechanics


def set_card_map(spark: SparkSession, folder: str) -> DataFrame:
    return views.set_card_map(_wh(spark, folder).core["cards"])


def v_set_design_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).set_profile


def release_period(spark: SparkSession, folder: str) -> DataFrame:
    return views.release_periods(_wh(spark, folder).design)


def release_period_order(spark: SparkSession, folder: str) -> DataFrame:
    return views.release_period_orders(_wh(spark, folder).design)


# Reports ----------------------------------------------------------------------------------------
def complexity_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.complexity_trend(_wh(spark, folder).design)


def keyword_density_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.keyword_density_trend(wh.design, wh.mechanics)


def creature_efficiency_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.creature_efficiency_trend(_wh(spark, folder).creatures)


def mechanic_frequency(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.mechanic_frequency(wh.design, wh.mechanics)


def mechanic_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mechanic_concentration(_wh(spark, folder).mechanics)


def expansion_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.expansion_profile(_wh(spark, folder).set_profile)


def set_zscores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.set_zscores(_wh(spark, folder).set_profile)


def set_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.set_outliers(reports.set_zscores(_wh(spark, folder).set_profile))
