"""Invariants of the warehouse that hold for any input."""

from pyspark.sql import functions as F
from grimoire.plans.warehouse import Warehouse


def test_color_proportions_add_up_to_one(spark, odd):
    profile = Warehouse.from_folder(spark, odd).set_profile
    total = F.col("colorless_proportion") + F.col("mono_card_proportion") + F.col("multi_card_proportion")
    assert profile.where(F.abs(total - 1.0) > 1e-9).count() == 0


def test_keys_of_core_link_tables_are_unique(spark, odd):
    wh = Warehouse.from_folder(spark, odd)
    assert wh.core["keywords"].groupBy("card_id", "keyword").count().where("count > 1").count() == 0
    assert wh.core["types"].groupBy("card_id", "face_index", "type_kind", "type").count().where("count > 1").count() == 0
