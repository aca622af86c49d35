"""Data-quality checks of the staging and core layers.

Schema checks compare table schemas with the declared contracts (metadata only); null and
uniqueness checks are one aggregate per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grimoire import schemas

SCHEMA_VIOLATIONS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("table_name", "column_name", "violation", "expected_type", "actual_type")]
)


def core_contracts() -> dict[str, T.StructType]:
    return {f"core_{name}": schema for name, schema in schemas.CORE.items()}


def staging_contracts() -> dict[str, T.StructType]:
    return dict(schemas.STAGING)


def schema_violations(tables: dict[str, DataFrame | None], contracts: dict[str, T.StructType]) -> list[tuple]:
    """Missing tables, missing columns and wrong types; order and extra columns are ignored."""
    rows = []
    for name, contract in contracts.items():
        df = tables.get(name)
        if df is None:
            rows.append((name, None, "missing_table", None, None))
            continue
        actual = {f.name: f.dataType for f in df.schema.fields}
        for field in contract.fields:
            if field.name not in actual:
                rows.append((name, field.name, "missing_column", field.dataType.simpleString(), None))
            elif not _same_type(actual[field.name], field.dataType):
                rows.append(
                    (name, field.name, "wrong_type", field.dataType.simpleString(), actual[field.name].simpleString())
                )
    return rows


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    """Types equal up to nullability."""
    return a.simpleString() == b.simpleString()


def check_schema(spark: SparkSession, tables: dict[str, DataFrame | None], contracts: dict[str, T.StructType]) -> DataFrame:
    return spark.createDataFrame(schema_violations(tables, contracts), SCHEMA_VIOLATIONS)


def check_not_null(raw_staging: dict[str, DataFrame]) -> DataFrame:
    """Null identifiers per staging table and identifier column, zeros included."""
    parts = []
    for table, df in raw_staging.items():
        cols = [c for c in schemas.columns(schemas.STAGING[table]) if c in schemas.IDENTIFIER_COLUMNS]
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).selectExpr(
                f"'{table}' as table_name", f"stack({len(cols)}, {stacked}) as (column_name, null_count)"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("null_count").cast("bigint"))


def duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    """Key values that occur in more than one row of a staging table."""
    keys = list(schemas.STAGING_KEYS[table])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.array(*[F.col(k).cast("string") for k in keys]).alias("key_values"),
            F.col("occurrences").cast("bigint"),
        )
    )


def check_unique(staging_tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table in schemas.UNIQUE_CHECKED:
        part = duplicate_keys(table, staging_tables[table])
        out = part if out is None else out.unionByName(part)
    return out


def quality_report(spark: SparkSession, raw_staging: dict[str, DataFrame], staging_tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per staging table and check (schema, not_null, unique); never blocks."""
    schema_rows = schema_violations(staging_tables, staging_contracts())
    schema_counts = {t: 0 for t in staging_tables}
    for row in schema_rows:
        schema_counts[row[0]] = schema_counts.get(row[0], 0) + 1
    schema_df = spark.createDataFrame(
        [(t, "schema", n) for t, n in schema_counts.items()], "table_name string, check_name string, violations bigint"
    )
    nulls = (
        check_not_null(raw_staging)
        .groupBy("table_name")
        .agg(F.sum("null_count").alias("violations"))
        .select("table_name", F.lit("not_null").alias("check_name"), F.col("violations").cast("bigint"))
    )
    dup_counts = check_unique(staging_tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    checked = spark.createDataFrame([(t,) for t in schemas.UNIQUE_CHECKED], "table_name string")
    uniques = checked.join(dup_counts, "table_name", "left").select(
        "table_name", F.lit("unique").alias("check_name"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violations")
    )
    out = schema_df.unionByName(nulls).unionByName(uniques)
    return out.withColumn("passed", F.col("violations") == 0)


def duplicate_key_rows(table: str, df: DataFrame) -> DataFrame:
    """Number of rows whose key occurs more than once (one-row DataFrame)."""
    if table not in schemas.UNIQUE_CHECKED:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("duplicate_key_rows"))
    return duplicate_keys(table, df).agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("duplicate_key_rows")
    )
