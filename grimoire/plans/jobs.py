"""Warehouse jobs: each stage reads what the previous one wrote and replaces its own output.

ingest archives -> scope filter -> staging layer -> core layer -> semantic layer -> reports

Every job takes explicit input and output folders. Outputs are Parquet tables, JSON Lines
records and small JSON/CSV reports, so each stage can be rerun or restarted on its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grimoire import rules, schemas
from grimoire.operators import catalog, quality, reports, scope, staging
from grimoire.operators.joins import attach_single_row
from grimoire.plans.semantic_layer import ANALYTIC_VIEWS, CORE_OBJECTS, SQL_FUNCTIONS
from grimoire.plans.warehouse import build_core, semantic_views
from grimoire.sources import archives, layers

CORE_PREVIEW_KEYS = {
    "cards": ("id",),
    "card_faces": ("card_id", "face_index"),
    "keywords": ("card_id", "keyword"),
    "types": ("card_id", "face_index", "type_kind", "type"),
    "sets": ("id",),
}


def _sub(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


# Ingest -----------------------------------------------------------------------------------------
def ingest_archives(spark: SparkSession, blobs: DataFrame, checksums: DataFrame, out_folder: str) -> DataFrame:
    """Verify every archive, decode only verified ones, write documents and provenance.

    Writes `documents` (path, archive_name, json) for verified archives and `provenance` (one
    row per archive, verified or not). Returns the provenance table as written.
    """
    records = archives.ingest_records(blobs, checksums).checkpoint(eager=True)
    records.where(F.col("json").isNotNull()).select("path", "archive_name", "json").write.mode("overwrite").parquet(
        _sub(out_folder, "documents")
    )
    records.select(*archives.INGEST_COLUMNS).write.mode("overwrite").parquet(_sub(out_folder, "provenance"))
    return spark.read.parquet(_sub(out_folder, "provenance"))


# Scope filter -----------------------------------------------------------------------------------
def scope_filter_catalog(
    spark: SparkSession, entries: DataFrame, set_records: DataFrame, out_folder: str,
    lists: scope.ScopeLists = scope.DEFAULT_LISTS,
) -> DataFrame:
    """Merge the catalog, classify cards and sets, write kept records and the audit.

    Writes `cards` and `sets` as JSON Lines (kept records, values unchanged) and `audit` as one
    JSON document. Returns (entity, outcome, record_count).
    """
    current = catalog.current_catalog(entries)
    cards = scope.classify_cards(current, lists).checkpoint(eager=True)
    sets = scope.classify_sets(set_records, lists).checkpoint(eager=True)
    layers.write_json_records(cards.where(F.col("kept")).select("card_key", "faces"), _sub(out_folder, "cards"))
    layers.write_json_records(
        sets.where(F.col("kept")).select(*schemas.columns(schemas.SET_RECORD)), _sub(out_folder, "sets")
    )
    audit = scope.filter_audit(cards, sets, lists=lists)
    scope.audit_document(audit, lists).coalesce(1).write.mode("overwrite").json(_sub(out_folder, "audit"))
    return audit.select("entity", "outcome", "record_count")


KEPT_CARDS_SCHEMA = T.StructType([f for f in schemas.CARD_ENTRIES.fields if f.name in ("card_key", "faces")])


def read_kept_cards(spark: SparkSession, scope_folder: str) -> DataFrame:
    return layers.read_json_records(spark, _sub(scope_folder, "cards"), KEPT_CARDS_SCHEMA)


def read_kept_sets(spark: SparkSession, scope_folder: str) -> DataFrame:
    return layers.read_json_records(spark, _sub(scope_folder, "sets"), schemas.SET_RECORD)


# Staging layer ----------------------------------------------------------------------------------
def build_staging_layer(spark: SparkSession, scope_folder: str, out_folder: str, preview_rows: int = 100) -> DataFrame:
    """Flatten kept records into the five staging tables, validate softly and write everything.

    Violations never block the write. Also writes the quality report (JSON) and a preview of the
    first rows of each table in key order. Returns per table: row_count, null_key_count,
    duplicate_key_rows.
    """
    raw = staging.raw_staging(read_kept_cards(spark, scope_folder), read_kept_sets(spark, scope_folder))
    tables = {name: staging.contract_view(name, staging.finish_staging(name, df)) for name, df in raw.items()}
    written = layers.write_parquet_layer(spark, tables, _sub(out_folder, "tables"))
    stored = layers.read_parquet_layer(spark, _sub(out_folder, "tables"), schemas.STAGING)
    report = quality.quality_report(spark, raw, stored)
    null_counts = (
        quality.check_not_null(raw)
        .groupBy("table_name")
        .agg(F.sum("null_count").cast("bigint").alias("null_key_count"))
    )
    dup_rows = None
    for name, df in stored.items():
        part = quality.duplicate_key_rows(name, df).select(F.lit(name).alias("table_name"), "duplicate_key_rows")
        dup_rows = part if dup_rows is None else dup_rows.unionByName(part)
    summary = written.join(null_counts, "table_name", "left").join(dup_rows, "table_name", "left").select(
        "table_name",
        "row_count",
        F.coalesce("null_key_count", F.lit(0).cast("bigint")).alias("null_key_count"),
        F.coalesce("duplicate_key_rows", F.lit(0).cast("bigint")).alias("duplicate_key_rows"),
    ).checkpoint(eager=True)
    _write_quality_document(spark, report, summary, quality.check_unique(stored), _sub(out_folder, "report"))
    for name, df in stored.items():
        layers.write_preview_csv(
            df, list(schemas.STAGING_KEYS[name]), _sub(out_folder, f"preview/{name}"), preview_rows
        )
    return summary


def _write_quality_document(spark, report: DataFrame, summary: DataFrame, duplicates: DataFrame, folder: str) -> None:
    """The staging quality report: `checks` (a row per table and check), one JSON `summary` with a
    list of errors per kind of check, their total and the row counts, and the repeated keys, which
    grow with the data, as JSON Lines."""
    report.write.mode("overwrite").parquet(_sub(folder, "checks"))
    report = spark.read.parquet(_sub(folder, "checks"))
    failed = F.concat_ws(":", "table_name", F.col("violations").cast("string"))

    def errors_of(check: str) -> Column:
        return F.sort_array(F.collect_list(F.when((F.col("check_name") == check) & ~F.col("passed"), failed)))

    errors = report.agg(
        errors_of("not_null").alias("missing_value_errors"),
        errors_of("schema").alias("schema_errors"),
        errors_of("unique").alias("validation_errors"),
        F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("total_errors"),
    )
    counts = summary.agg(F.map_from_entries(F.collect_list(F.struct("table_name", "row_count"))).alias("row_counts"))
    attach_single_row(errors, counts).coalesce(1).write.mode("overwrite").json(_sub(folder, "summary"))
    duplicates.write.mode("overwrite").json(_sub(folder, "duplicate_keys"))


# Core layer -------------------------------------------------------------------------------------
class SchemaGateError(RuntimeError):
    """The core tables do not match their declared schemas; only the report was written."""


def build_core_layer(spark: SparkSession, staging_folder: str, out_folder: str, preview_rows: int = 100) -> DataFrame:
    """Derive the five core tables from staging, gate them on their schemas and write them.

    Missing staging tables are all reported before failing. A schema violation fails the job
    before any core table is written. Either way the warehouse report says what was wrong.
    Returns (table_name, row_count, column_count).
    """
    report_folder = _sub(out_folder, "report")
    try:
        stg = layers.read_parquet_layer(spark, _sub(staging_folder, "tables"), schemas.STAGING)
    except layers.MissingTablesError as missing:
        _write_core_report(spark, {}, [f"missing staging table: {name}" for name in missing.missing], report_folder)
        raise
    core_tables = build_core(stg)
    violations = quality.schema_violations(core_tables, {k: v for k, v in schemas.CORE.items()})
    if violations:
        _write_core_report(spark, {}, [": ".join(str(x) for x in v if x is not None) for v in violations], report_folder)
        raise SchemaGateError(f"core schema check failed: {violations}")
    declared = {name: df.select(*schemas.columns(schemas.CORE[name])) for name, df in core_tables.items()}
    written = layers.write_parquet_layer(spark, declared, _sub(out_folder, "tables"))
    stored = {name: spark.read.parquet(layers.table_path(_sub(out_folder, "tables"), name)) for name in declared}
    for name, df in stored.items():
        layers.write_preview_csv(df, list(CORE_PREVIEW_KEYS[name]), _sub(out_folder, f"preview/{name}"), preview_rows)
    counts = {r["table_name"]: r["row_count"] for r in written.collect()}
    _write_core_report(spark, counts, [], report_folder)
    return spark.createDataFrame(
        [(name, counts[name], len(df.columns)) for name, df in stored.items()],
        "table_name string, row_count bigint, column_count int",
    )


def _write_core_report(spark: SparkSession, row_counts: dict[str, int], errors: list[str], folder: str) -> None:
    report = spark.createDataFrame(
        [(row_counts, not errors, errors)], "row_counts map<string,bigint>, schema_valid boolean, errors array<string>"
    )
    report.coalesce(1).write.mode("overwrite").json(folder)


def read_core_layer(spark: SparkSession, core_folder: str) -> dict[str, DataFrame]:
    return layers.read_parquet_layer(spark, _sub(core_folder, "tables"), schemas.CORE)


# Semantic layer ---------------------------------------------------------------------------------
def publish_semantic_layer(spark: SparkSession, core_folder: str) -> DataFrame:
    """Expose core.<table> over the written core tables and the four analytics.* views.

    Idempotent: namespaces are created when absent and views are replaced. A missing core
    table fails before anything is published. Returns (namespace, object_name, row_count).
    """
    layers.read_parquet_layer(spark, _sub(core_folder, "tables"), schemas.CORE)
    spark.sql("CREATE DATABASE IF NOT EXISTS core")
    spark.sql("CREATE DATABASE IF NOT EXISTS analytics")
    for name in CORE_OBJECTS:
        path = layers.table_path(_sub(core_folder, "tables"), name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW core.{name} AS SELECT * FROM parquet.`{path}`")
    for name, signature in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE FUNCTION analytics.{name}{signature}")
    for name, sql in ANALYTIC_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW analytics.{name} AS {sql}")
    rows = [("core", name, spark.table(f"core.{name}").count()) for name in CORE_OBJECTS]
    rows += [("analytics", name, spark.table(f"analytics.{name}").count()) for name in ANALYTIC_VIEWS]
    return spark.createDataFrame(rows, "namespace string, object_name string, row_count bigint")


# Reports ----------------------------------------------------------------------------------------
ReportFn = Callable[[dict[str, DataFrame]], DataFrame]

DESIGN_REPORTS: tuple[tuple[str, ReportFn], ...] = (
    ("q1_complexity_trend", lambda v: reports.complexity_trend(v["v_card_design_features"])),
    ("q2_keyword_density_trend", lambda v: reports.keyword_density_trend(v["v_card_design_features"], v["v_color_mechanics"])),
    ("q3_creature_efficiency_trend", lambda v: reports.creature_efficiency_trend(v["v_creature_design_features"])),
    ("q4_mechanic_frequency", lambda v: reports.mechanic_frequency(v["v_card_design_features"], v["v_color_mechanics"])),
    ("q5_mechanic_concentration", lambda v: reports.mechanic_concentration(v["v_color_mechanics"])),
    ("q6_expansion_profile", lambda v: reports.expansion_profile(v["v_set_design_profile"])),
    ("q7_set_outliers", lambda v: reports.set_outliers(reports.set_zscores(v["v_set_design_profile"]))),
)

RUN_LOG_SCHEMA = "report_name string, success boolean, row_count bigint, result_columns array<string>, error string"


class ReportViews(dict):
    """The semantic views, each written to `folder` when a report first asks for it.

    The other views read the written card features, so no report computes those again.
    """

    def __init__(self, core_tables: dict[str, DataFrame], folder: str):
        super().__init__()
        self._core_tables, self._folder = core_tables, folder

    def __missing__(self, name: str) -> DataFrame:
        cards = None if name == "v_card_design_features" else self["v_card_design_features"]
        view = semantic_views(self._core_tables, rules.RULINGS_WEIGHT, cards)[name]
        path = _sub(self._folder, name)
        view.write.mode("overwrite").parquet(path)
        self[name] = view.sparkSession.read.schema(view.schema).parquet(path)
        return self[name]


def run_design_reports(
    spark: SparkSession, core_folder: str, out_folder: str, report_list: Sequence[tuple[str, ReportFn]] | None = None
) -> DataFrame:
    """Answer the design questions from the core tables; one CSV per report, in its row order, plus a run log.

    Reports are functions of the semantic views by name; the default is DESIGN_REPORTS. A report that fails is logged with its error and the others still run. Returns the log.
    """
    views = ReportViews(read_core_layer(spark, core_folder), _sub(out_folder, "views"))
    log, outputs = [], []
    for name, fn in DESIGN_REPORTS if report_list is None else report_list:
        written = layers.table_path(_sub(out_folder, "results"), name)
        try:
            result = fn(views)
            obs = Observation(f"rows_{name}")
            placed = result.observe(obs, F.count(F.lit(1)).alias("rows")).withColumn("_place", F.monotonically_increasing_id())
            one_file = placed.coalesce(1).sortWithinPartitions("_place").drop("_place")
            one_file.write.mode("overwrite").option("header", "true").options(**layers.CSV_OPTIONS).csv(written)
            log.append((name, True, int(obs.get["rows"]), list(result.columns), None))
            outputs.append((name, written))
        except Exception as exc:  # a failing report is logged and the run continues
            log.append((name, False, None, [], f"{type(exc).__name__}: {exc}"))
    log_df = spark.createDataFrame(log, RUN_LOG_SCHEMA)
    files = spark.createDataFrame(outputs, "report_name string, output_file string")
    run_doc = log_df.join(files, "report_name", "left").agg(
        F.sort_array(F.collect_list(F.struct(*log_df.columns, "output_file"))).alias("reports"),
        F.count(F.lit(1)).alias("total_queries"),
        F.lit(dt.datetime.now(dt.timezone.utc).isoformat()).alias("run_at"),
    )
    run_doc.coalesce(1).write.mode("overwrite").json(_sub(out_folder, "run_log"))
    return log_df


# Whole refresh ----------------------------------------------------------------------------------
STAGES = ("ingest", "scope", "staging", "core", "publish", "reports")


_MARKER = "stage string, after string, finished_at string"
_LOGGED = f"reports array<struct<{RUN_LOG_SCHEMA.replace(' ', ':').replace(',:', ',')}>>"


def _finished(spark: SparkSession, root: str, stage: str, after: str) -> str | None:
    """When the stage finished on what is named by `after`; None if it hasn't."""
    try:
        marker = spark.read.schema(_MARKER).json(_sub(root, f"_stages/{stage}")).first()
    except AnalysisException:
        return None
    return marker["finished_at"] if marker and marker["after"] == after else None


def _input_digest(*inputs: DataFrame) -> str:
    """Changes when rows of the landed tables do; archives count by path, time and length."""
    parts = []
    for df in inputs:
        columns = [f for f in df.schema.fields if f.name != "content"]
        plain = [F.col(f.name) if isinstance(f.dataType, T.AtomicType) else F.to_json(f.name) for f in columns]
        parts += df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*plain)), F.sum(F.xxhash64(*plain) % 1_000_003)).first()
    return "-".join(map(str, parts))


def full_warehouse_refresh(
    spark: SparkSession,
    blobs: DataFrame,
    checksums: DataFrame,
    entries: DataFrame,
    set_records: DataFrame,
    root: str,
    resume: bool = True,
) -> DataFrame:
    """Run the six stages in order, each from the previous stage's written output.

    With `resume`, a stage is skipped if it has finished on the present output of the one before, so
    a stopped run continues where it stopped, and changed input or a stage that ran again makes
    all later stages run. Views are published every time, since they may live in the session only.
    A core schema failure raises and stops the later stages. Returns the report run log.
    """
    paths = {s: _sub(root, s) for s in STAGES}
    stages: dict[str, Callable[[], object]] = {
        "ingest": lambda: ingest_archives(spark, blobs, checksums, paths["ingest"]),
        "scope": lambda: scope_filter_catalog(spark, entries, set_records, paths["scope"]),
        "staging": lambda: build_staging_layer(spark, paths["scope"], paths["staging"]),
        "core": lambda: build_core_layer(spark, paths["staging"], paths["core"]),
        "reports": lambda: run_design_reports(spark, paths["core"], paths["reports"]),
    }
    after = _input_digest(blobs, checksums, entries, set_records)
    for stage, run in stages.items():
        if stage == "reports":
            publish_semantic_layer(spark, paths["core"])
        finished = _finished(spark, root, stage, after) if resume else None
        if finished is None:
            run()
            finished = dt.datetime.now(dt.timezone.utc).isoformat()
            marker = spark.createDataFrame([(stage, after, finished)], _MARKER)
            marker.coalesce(1).write.mode("overwrite").json(_sub(root, f"_stages/{stage}"))
        after = finished
    return spark.read.schema(_LOGGED).json(_sub(paths["reports"], "run_log")).selectExpr("inline(reports)")


def release_warehouse_refresh(spark: SparkSession, blobs: DataFrame, checksums: DataFrame, root: str) -> DataFrame:
    """Build every layer under `root` from catalog releases alone, replacing earlier ones.

    Only verified archives are read. Returns (layer, object_name, row_count) for every table, view
    and report; a failed report has no row count. A core schema failure raises after its report is saved.
    """
    paths = {s: _sub(root, s) for s in ("entries", *STAGES)}
    ingest_archives(spark, blobs, checksums, paths["ingest"])
    documents = spark.read.parquet(_sub(paths["ingest"], "documents")).join(blobs.select("path", "modificationTime"), "path")
    loaded = {"cards": archives.release_cards(documents), "sets": archives.release_sets(documents)}
    entries = layers.write_parquet_layer(spark, loaded, paths["entries"])
    cards, sets = (spark.read.schema(df.schema).parquet(layers.table_path(paths["entries"], n)) for n, df in loaded.items())
    scope_filter_catalog(spark, cards, sets, paths["scope"])
    staged = build_staging_layer(spark, paths["scope"], paths["staging"])
    core = build_core_layer(spark, paths["staging"], paths["core"])
    views = publish_semantic_layer(spark, paths["core"]).where("namespace = 'analytics'")
    log = run_design_reports(spark, paths["core"], paths["reports"]).withColumnRenamed("report_name", "object_name")
    result = views.select(F.col("namespace").alias("layer"), "object_name", "row_count")
    for layer, counts in {"entries": entries, "staging": staged, "core": core}.items():
        result = result.union(counts.select(F.lit(layer), "table_name", "row_count"))
    return result.union(log.select(F.lit("reports"), "object_name", "row_count"))
