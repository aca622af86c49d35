"""State kept batch by batch must equal what one pass over all rows gives, whatever the order."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from grimoire import schemas
from grimoire.plans import warehouse_queries as wq
from grimoire.plans.warehouse import Warehouse
from grimoire.session import ensure_checkpoint_dir
from grimoire.sources import tables
from grimoire.streaming import deliveries, set_profile


def rows_of(df):
    return sorted(spark_rows(df), key=repr)


def all_landings(spark, folder):
    first, *others = [spark.read.schema(schemas.CARD_ENTRIES).parquet(f"{folder}/{n}.parquet") for n in wq.LANDING_FOLDERS]
    for rows in others:
        first = first.unionByName(rows)
    return first


def test_set_profile_after_every_batch(spark, tiny, scratch_dir):
    ensure_checkpoint_dir(spark)
    sets = tables.set_entries(spark, tiny)
    entries = all_landings(spark, tiny).withColumn("part", F.xxhash64("card_key", "landed_at", "archive_name") % 3)
    seen = None
    for batch_id, part in enumerate([2, 0, -1, 1, -2]):
        batch = entries.where(F.col("part") == part).drop("part")
        seen = batch if seen is None else seen.unionByName(batch)
        before = spark.read.parquet(f"{scratch_dir}/sets").count() if batch_id else 0
        for _ in range(1 + (batch_id == 2)):  # the third batch runs twice, as after a failure
            set_profile.update_set_profile(batch, sets, scratch_dir, batch_id)
        assert spark.read.parquet(f"{scratch_dir}/sets").count() > before
        assert rows_of(set_profile.read_set_profile(spark, sets, scratch_dir)) == rows_of(Warehouse(seen, sets).set_profile)
    # Entries that landed before change no current card, so no set is written.
    set_profile.update_set_profile(batch, sets, scratch_dir, 5)
    assert spark.read.parquet(f"{scratch_dir}/sets").where("batch_id = 5").count() == 0


def test_set_profile_stream(spark, odd):
    expected = Warehouse(all_landings(spark, odd), tables.set_entries(spark, odd)).set_profile
    assert rows_of(wq.stream_set_design_profile(spark, odd)) == rows_of(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_deliveries_in_any_order(spark, scratch_dir, seed):
    ensure_checkpoint_dir(spark)
    draw, start = random.Random(seed), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(draw.choice("abc"), f"card {draw.randint(1, 6)}", start + dt.timedelta(minutes=30 * draw.randint(0, 400))) for _ in range(90)]
    rows += rows[:5] + [("a", "edge", start + dt.timedelta(hours=h)) for h in (300, 310, 319.999, 329.999)]
    draw.shuffle(rows)
    for batch_id in range(4):
        batch = spark.createDataFrame(rows[batch_id::4], "archive_name string, card_key string, landed_at timestamp")
        for _ in range(1 + (batch_id == 1)):
            deliveries.update_deliveries(batch, scratch_dir, batch_id, gap_hours=10)
    expected = []
    for name in "abc":
        group = []
        for _, key, at in sorted((r for r in rows if r[0] == name), key=lambda r: r[2]) + [(name, None, None)]:
            if group and (at is None or at - group[-1][1] >= dt.timedelta(hours=10)):
                expected.append((name, group[0][1], group[-1][1], len(group), len({k for k, _ in group})))
                group = []
            group.append((key, at))
    found = [tuple(r) for r in deliveries.read_deliveries(spark, scratch_dir).collect()]
    utc = lambda t: t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert sorted((a, utc(b), utc(c), *d) for a, b, c, *d in found) == sorted((a, utc(b), utc(c), *d) for a, b, c, *d in expected)
