"""Catalog merge: from many landed archives to one current entry per card key.

The same card key lands several times: exact repeats, re-issues with updated printings or
rulings, and late arrivals. The current entry is the one with the greatest data date, then the
greatest landing time, then the greatest archive name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from grimoire import schemas
from grimoire.functions import slug

ENTRY_COLUMNS = ("card_key", "archive_name", "data_date", "data_version", "landed_at", "faces")


def canonical_faces(faces: Column) -> Column:
    """Faces with legalities as sorted (format, status) pairs, so equal maps compare equal."""
    return F.transform(
        faces,
        lambda f: f.dropFields("legalities").withField(
            "legalities", F.array_sort(F.map_entries(f.getField("legalities")))
        ),
    )


def content_digest(**values: Column) -> Column:
    """SHA-256 of the named values written as JSON with nulls kept.

    Unlike Spark's hash functions it tells a null from an empty list and one field from the next.
    """
    fields = F.struct(*[value.alias(name) for name, value in values.items()])
    return F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256)


def row_digest() -> Column:
    """Digest of a whole landed row."""
    plain = {c: F.col(c) for c in ("card_key", "archive_name", "data_date", "data_version")}
    return content_digest(**plain, landed_at=F.unix_micros("landed_at"), faces=canonical_faces(F.col("faces")))


def currency_order() -> Column:
    """Ordering key of a landed row: data date (null lowest), landing time, archive name."""
    return F.struct(F.col("data_date"), F.col("landed_at"), F.col("archive_name"))


def latest(entries: DataFrame, *values: Column) -> DataFrame:
    """card_key with the given values of its current entry.

    Values are computed per landed row and only they are shuffled; combining them before the shuffle
    keeps a card key with a large share of all rows from landing whole in one task.
    """
    current = entries.groupBy("card_key").agg(F.max_by(F.struct(*values), currency_order()).alias("current"))
    return current.select("card_key", "current.*")


def current_catalog(entries: DataFrame) -> DataFrame:
    """One row per card_key with its current entry."""
    return latest(entries, *[F.col(c) for c in ENTRY_COLUMNS if c != "card_key"])


def change_log(entries: DataFrame) -> DataFrame:
    """One row per delivered version of a card and face field that differs from the version before.

    Versions are a card's distinct rows by data date, landing time and archive; a changed number of
    faces is one change, of field 'faces'. Fields are compared by digest, so texts aren't carried.
    """
    faces = canonical_faces(F.col("faces"))
    names = schemas.CARD_ENTRIES["faces"].dataType.elementType.fieldNames()
    fields = F.array(*[F.struct(F.lit(n).alias("field"), content_digest(v=faces.getField(n)).alias("digest")) for n in names])
    versions = entries.select(
        "card_key", "data_date", "landed_at", "archive_name", row_digest().alias("row_digest"),
        F.coalesce(F.array_size("faces"), F.lit(0)).alias("n"), fields.alias("fields"),
    ).dropDuplicates(["card_key", "row_digest"])
    order = Window.partitionBy("card_key").orderBy(F.col("data_date").asc_nulls_first(), "landed_at", "archive_name")
    before = {f"previous_{c}": F.lag(c).over(order) for c in ("archive_name", "n", "fields")}
    pairs = versions.withColumn("position", F.row_number().over(order)).withColumns(before).where("position > 1")
    changed = F.when(F.col("n") != F.col("previous_n"), F.array(F.lit("faces"))).when(
        F.col("n") > 0, F.expr("transform(array_except(fields, previous_fields), x -> x.field)")
    )
    return pairs.select(
        "card_key", "data_date", "landed_at", "archive_name", F.explode(changed).alias("field"), "previous_archive_name"
    )


def _version_counts(versions: DataFrame) -> DataFrame:
    """Number of distinct row_digest values per card_key."""
    return versions.select("card_key", "row_digest").distinct().groupBy("card_key").agg(F.count(F.lit(1)).alias("version_count"))


def catalog_snapshot(entries: DataFrame) -> DataFrame:
    """The merged catalog as a report: card_key, archive_name, data_date, landed_at, version_count."""
    current = latest(entries, F.col("archive_name"), F.col("data_date"), F.col("landed_at"))
    return current.join(_version_counts(entries.select("card_key", row_digest().alias("row_digest"))), "card_key")


def version_conflicts(entries: DataFrame) -> DataFrame:
    """Card keys delivered with at least two different face lists across archives.

    version_count counts distinct face lists; archives lists every archive that delivered the
    key; latest_archive is the archive of the current entry.
    """
    digested = entries.withColumn("faces_digest", content_digest(faces=canonical_faces(F.col("faces"))))
    per_key = digested.groupBy("card_key").agg(
        F.count_distinct("faces_digest").alias("version_count"),
        F.array_sort(F.collect_set("archive_name")).alias("archives"),
        F.max_by(F.col("archive_name"), currency_order()).alias("latest_archive"),
    )
    return per_key.where(F.col("version_count") >= 2).select(
        "card_key", F.col("version_count").cast("bigint"), "archives", "latest_archive"
    )


def slug_ids(entries: DataFrame) -> DataFrame:
    """Distinct card keys with their slug id."""
    return entries.select("card_key").distinct().select("card_key", slug(F.col("card_key")).alias("id"))


def slug_collisions(entries: DataFrame) -> DataFrame:
    """Ids shared by two or more distinct card keys, with those keys sorted."""
    ids = slug_ids(entries)
    return (
        ids.groupBy("id")
        .agg(F.array_sort(F.collect_list("card_key")).alias("card_keys"), F.count(F.lit(1)).alias("key_count"))
        .where(F.col("key_count") >= 2)
        .select("id", "card_keys", F.col("key_count").cast("bigint"))
    )


# Incremental catalog ------------------------------------------------------------------------------
#
# The catalog folder holds two tables, partitioned by the source of a batch and its number:
#   entries/   the current entry per card_key among the batch's rows;
#   versions/  the digest of every distinct row of the batch.
# An upsert only appends what its own batch adds, so its cost doesn't grow with the catalog. Writing
# a batch again replaces its partitions, and reading merges all batches and counts equal digests
# once, so replays and rows that land again change nothing.

_PLACE = "source string, batch_id long"
_ENTRIES = StructType([f for f in schemas.CARD_ENTRIES.fields if f.name in ENTRY_COLUMNS])


def upsert_catalog(entries: DataFrame, folder: str, batch_id: int, source: str = "batch") -> None:
    """Add a batch of landed entries to the catalog at `folder`.

    Batches are told apart by source and batch_id; give every stream its own source.
    """
    added = {
        "entries": current_catalog(entries).select(*ENTRY_COLUMNS),
        "versions": entries.select("card_key", row_digest().alias("row_digest"), "landed_at").distinct(),
    }
    for name, rows in added.items():
        (
            rows.withColumns({"source": F.lit(source), "batch_id": F.lit(int(batch_id)).cast("bigint")})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source", "batch_id")
            .parquet(f"{folder.rstrip('/')}/{name}")
        )


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    root = folder.rstrip("/")
    entries = spark.read.schema(StructType([*_ENTRIES.fields, *_parse(_PLACE)])).parquet(f"{root}/entries")
    versions = spark.read.schema(f"card_key string, row_digest string, landed_at timestamp, {_PLACE}").parquet(f"{root}/versions")
    return entries.select(*ENTRY_COLUMNS), versions.select("card_key", "row_digest", "landed_at")


def _parse(ddl: str) -> list[StructField]:
    return list(StructType.fromDDL(ddl).fields)


def stored_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The current entries of every batch in the catalog at `folder`; a card key may have one in several."""
    return _stored(spark, folder)[0]


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog at `folder`: one row per card_key with its current entry and version_count."""
    entries, versions = _stored(spark, folder)
    return current_catalog(entries).join(_version_counts(versions), "card_key")


def late_versions(spark: SparkSession, folder: str) -> DataFrame:
    """read_catalog with late_versions: a card's versions that landed after its current entry did."""
    current = read_catalog(spark, folder)
    landed = _stored(spark, folder)[1].distinct().withColumnRenamed("landed_at", "version_landed_at")
    late = (
        landed.join(current.select("card_key", "landed_at"), "card_key")
        .groupBy("card_key")
        .agg(F.count_if(F.col("version_landed_at") > F.col("landed_at")).alias("late_versions"))
    )
    return current.join(late, "card_key")


def compact_catalog(spark: SparkSession, folder: str, into: str) -> None:
    """Write the catalog at `folder` as a single batch of a new catalog at `into`."""
    entries, versions = _stored(spark, folder)
    for name, rows in {"entries": current_catalog(entries).select(*ENTRY_COLUMNS), "versions": versions.distinct()}.items():
        placed = rows.withColumns({"source": F.lit("compacted"), "batch_id": F.lit(0).cast("bigint")})
        placed.write.partitionBy("source", "batch_id").parquet(f"{into.rstrip('/')}/{name}")
