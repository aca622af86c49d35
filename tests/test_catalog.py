"""Catalog merge: current entry choice, version counts, idempotence, upserts and streams."""

import datetime as dt

from cards import entries_df, entry, playable_face
from grimoire import schemas
from grimoire.operators import catalog
from grimoire.streaming import catalog_stream


def t(day, hour=0):
    return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)


def snapshot_rows(df):
    return sorted((r["card_key"], r["archive_name"], r["data_date"], r["version_count"]) for r in df.collect())


def sample(spark):
    f1, f2 = [playable_face(text="old")], [playable_face(text="new")]
    rows = [
        entry("A", f1, "a1", "2025-01-01", landed=t(2)),
        entry("A", f1, "a1", "2025-01-01", landed=t(2)),  # exact repeat
        entry("A", f2, "a2", "2025-01-05", landed=t(6)),
        entry("A", f1, "a3", "2024-12-31", landed=t(20)),  # late, older data date
        entry("B", f1, "b1", None, landed=t(3)),
        entry("B", f2, "b0", "2024-01-01", landed=t(1)),
        entry("C", None, "c1", "2025-01-01", landed=t(1)),
        entry("C", f1, "c2", "2025-01-01", landed=t(2)),
        entry("c", f1, "c2", "2025-01-01", landed=t(2)),
    ]
    return entries_df(spark, rows)


EXPECTED = [
    ("A", "a2", "2025-01-05", 3),
    ("B", "b0", "2024-01-01", 2),
    ("C", "c2", "2025-01-01", 2),
    ("c", "c2", "2025-01-01", 1),
]


def test_snapshot(spark):
    assert snapshot_rows(catalog.catalog_snapshot(sample(spark))) == EXPECTED


def test_merge_is_idempotent(spark):
    entries = sample(spark)
    twice = entries.unionByName(entries)
    assert snapshot_rows(catalog.catalog_snapshot(twice)) == EXPECTED


def test_upsert_in_batches_and_replay(spark, scratch_dir):
    entries = sample(spark)
    first = entries.where("card_key = 'A' OR archive_name = 'b1'")
    second = entries.where("NOT (card_key = 'A' OR archive_name = 'b1')")
    folder = f"{scratch_dir}/catalog"
    catalog.upsert_catalog(first, folder, 0)
    catalog.upsert_catalog(second, folder, 1)
    catalog.upsert_catalog(second, folder, 1)  # replayed batch
    catalog.upsert_catalog(entries, folder, 2)  # rows seen before
    assert snapshot_rows(catalog.read_catalog(spark, folder)) == EXPECTED


def test_version_conflicts(spark):
    rows = {r["card_key"]: (r["version_count"], r["archives"], r["latest_archive"])
            for r in catalog.version_conflicts(sample(spark)).collect()}
    assert rows == {"A": (2, ["a1", "a2", "a3"], "a2"), "B": (2, ["b0", "b1"], "b0"), "C": (2, ["c1", "c2"], "c2")}


def test_stream_equals_batch(spark, sf001, scratch_dir):
    entries = spark.read.parquet(f"{sf001}/card_entries.parquet")
    landing = f"{scratch_dir}/landing"
    entries.repartition(5).write.parquet(landing)
    stream = spark.readStream.schema(schemas.CARD_ENTRIES).option("maxFilesPerTrigger", 2).parquet(landing)
    q = catalog_stream.start_catalog_stream(stream, f"{scratch_dir}/catalog", f"{scratch_dir}/ck")
    q.awaitTermination()
    streamed = catalog.read_catalog(spark, f"{scratch_dir}/catalog")
    batch = catalog.catalog_snapshot(entries)
    key = ["card_key", "data_date", "version_count"]
    assert sorted(map(tuple, streamed.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))
    # A restarted stream with its checkpoint sees nothing new and changes nothing.
    q = catalog_stream.start_catalog_stream(
        spark.readStream.schema(schemas.CARD_ENTRIES).parquet(landing), f"{scratch_dir}/catalog", f"{scratch_dir}/ck"
    )
    q.awaitTermination()
    again = catalog.read_catalog(spark, f"{scratch_dir}/catalog")
    assert again.count() == streamed.count()


def test_landing_volume_stream(spark, sf001, scratch_dir):
    entries = spark.read.parquet(f"{sf001}/card_entries.parquet")
    landing = f"{scratch_dir}/landing"
    entries.repartition(4).write.parquet(landing)
    stream = spark.readStream.schema(schemas.CARD_ENTRIES).option("maxFilesPerTrigger", 1).parquet(landing)
    q = catalog_stream.start_landing_volume_stream(stream, f"{scratch_dir}/parts", f"{scratch_dir}/ck")
    q.awaitTermination()
    got = catalog_stream.landing_volume(spark, f"{scratch_dir}/parts")
    assert got.agg({"entry_count": "sum"}).first()[0] == entries.count()
    assert got.where("distinct_keys > entry_count").count() == 0


def test_versions_tell_null_from_empty_and_field_from_field(spark, scratch_dir):
    faces = [
        None,
        [],
        [playable_face(colors=None)],
        [playable_face(colors=[])],
        [playable_face(supertypes=["W"], subtypes=[])],
        [playable_face(supertypes=[], subtypes=["W"])],
    ]
    entries = entries_df(spark, [entry("A", f, "a", "2025-01-01", landed=t(2)) for f in faces])
    assert catalog.catalog_snapshot(entries).first()["version_count"] == len(faces)
    assert catalog.version_conflicts(entries).first()["version_count"] == len(faces)
    catalog.upsert_catalog(entries, f"{scratch_dir}/c", 0)
    assert catalog.read_catalog(spark, f"{scratch_dir}/c").first()["version_count"] == len(faces)


def test_sources_with_equal_batch_numbers_and_compaction(spark, scratch_dir):
    entries = sample(spark)
    folder = f"{scratch_dir}/catalog"
    catalog.upsert_catalog(entries.where("archive_name = 'a2'"), folder, 0, source="one")
    catalog.upsert_catalog(entries.where("archive_name <> 'a2'"), folder, 0, source="two")
    assert snapshot_rows(catalog.read_catalog(spark, folder)) == EXPECTED
    catalog.compact_catalog(spark, folder, f"{folder}-compact")
    assert snapshot_rows(catalog.read_catalog(spark, f"{folder}-compact")) == EXPECTED


def test_two_streams_feed_one_catalog(spark, scratch_dir):
    entries = sample(spark)
    for name, rows in (("x", "archive_name = 'a2'"), ("y", "archive_name <> 'a2'")):
        entries.where(rows).write.parquet(f"{scratch_dir}/{name}")
        stream = spark.readStream.schema(schemas.CARD_ENTRIES).parquet(f"{scratch_dir}/{name}")
        catalog_stream.start_catalog_stream(stream, f"{scratch_dir}/catalog", f"{scratch_dir}/ck-{name}").awaitTermination()
    assert snapshot_rows(catalog.read_catalog(spark, f"{scratch_dir}/catalog")) == EXPECTED


def test_empty_landing(spark, scratch_dir):
    catalog.upsert_catalog(sample(spark).limit(0), f"{scratch_dir}/c", 0)
    assert catalog.read_catalog(spark, f"{scratch_dir}/c").count() == 0


def test_change_log(spark):
    one, two = playable_face(text="a", subtypes=None), playable_face(text="b", subtypes=[])
    rows = [
        entry("A", [one], "a1", "2025-01-01", landed=t(2)),
        entry("A", [one], "a1", "2025-01-01", landed=t(2)),  # exact repeat
        entry("A", [two], "a2", "2025-01-03", landed=t(4)),
        entry("A", [two, one], "a3", "2025-01-05", landed=t(6)),
        entry("B", None, "b1", None, landed=t(9)),
        entry("B", [], "b2", "2025-01-01", landed=t(3)),
    ]
    found = {(r["archive_name"], r["field"], r["previous_archive_name"]) for r in catalog.change_log(entries_df(spark, rows)).collect()}
    assert found == {("a2", "text", "a1"), ("a2", "subtypes", "a1"), ("a3", "faces", "a2")}


def test_late_versions(spark, scratch_dir):
    catalog.upsert_catalog(sample(spark), f"{scratch_dir}/c", 0)
    late = {r["card_key"]: r["late_versions"] for r in catalog.late_versions(spark, f"{scratch_dir}/c").collect()}
    assert late == {"A": 1, "B": 1, "C": 0, "c": 0}
