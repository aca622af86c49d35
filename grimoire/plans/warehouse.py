"""The warehouse as one lazy plan, from landed tables to semantic views.

`Warehouse` wires the layers together: current catalog -> scope -> staging -> core -> views.
Each property is a DataFrame built once per instance; nothing is computed until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire import rules
from grimoire.operators import catalog, core, scope, staging, views
from grimoire.session import ensure_checkpoint_dir
from grimoire.sources import tables


class Warehouse:
    """Layers of the card-design warehouse derived from landed entries and set records."""

    def __init__(
        self,
        entries: DataFrame,
        set_records: DataFrame,
        rulings_weight: int = rules.RULINGS_WEIGHT,
        materialize: bool = False,
    ):
        self.entries = entries
        self.set_records = set_records
        self.rulings_weight = rulings_weight
        self.materialize = materialize

    def _cut(self, df: DataFrame, always: bool = False) -> DataFrame:
        """Materialize a layer that several later steps read, in the shared checkpoint folder.

        The merged catalog, the core tables and the card view each feed many relations; writing
        them once keeps later plans short and avoids recomputing the merge for every consumer.
        A lost executor then recomputes only from the last written layer.
        """
        if not (self.materialize or always):
            return df
        ensure_checkpoint_dir(df.sparkSession)
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        written = df.checkpoint(eager=True)
        df.unpersist()
        return written

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "Warehouse":
        return cls(tables.card_entries(spark, folder), tables.set_entries(spark, folder), **kwargs)

    # Scope -------------------------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return catalog.current_catalog(self.entries)

    @cached_property
    def classified_cards(self) -> DataFrame:
        return scope.classify_cards(self.current)

    @cached_property
    def kept_cards(self) -> DataFrame:
        return self._cut(self.classified_cards.where(F.col("kept")).select("card_key", "faces"))

    @cached_property
    def classified_sets(self) -> DataFrame:
        return scope.classify_sets(self.set_records)

    @cached_property
    def kept_sets(self) -> DataFrame:
        return self.classified_sets.where(F.col("kept")).drop("exclusion_reason", "kept")

    # Staging -----------------------------------------------------------------------------
    @cached_property
    def raw_staging(self) -> dict[str, DataFrame]:
        return staging.raw_staging(self.kept_cards, self.kept_sets)

    @cached_property
    def staging(self) -> dict[str, DataFrame]:
        return {name: staging.finish_staging(name, df) for name, df in self.raw_staging.items()}

    # Core --------------------------------------------------------------------------------
    @cached_property
    def core(self) -> dict[str, DataFrame]:
        built = build_core(self.staging)
        return {name: self._cut(df) if name in ("cards", "card_faces") else df for name, df in built.items()}

    # Views -------------------------------------------------------------------------------
    @cached_property
    def design(self) -> DataFrame:
        return self._cut(views.v_card_design_features(self.core["cards"], self.core["types"], self.rulings_weight))

    @cached_property
    def creatures(self) -> DataFrame:
        return views.v_creature_design_features(self.core["card_faces"], self.core["types"], self.design)

    @cached_property
    def mechanics(self) -> DataFrame:
        return views.v_color_mechanics(self.core["keywords"], self.design)

    @cached_property
    def set_profile(self) -> DataFrame:
        # One row per set: small, and read twice by the z-scores (global stats and scored rows).
        return self._cut(views.v_set_design_profile(self.core["cards"], self.design, self.core["sets"]), always=True)


def build_core(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five core tables from the five staging tables."""
    faces = core.core_card_faces(stg["faces"])
    types = core.core_types(stg["types"])
    keywords = core.core_keywords(stg["keywords"])
    sets = core.core_sets(stg["sets"])
    cards = core.core_cards(stg["cards"], faces, types, keywords, sets)
    return {"cards": cards, "card_faces": faces, "keywords": keywords, "types": types, "sets": sets}


def semantic_views(
    core_tables: dict[str, DataFrame], rulings_weight: int = rules.RULINGS_WEIGHT, cards: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The four analytic views over a set of core tables; `cards` may hold the card features already."""
    design = cards if cards is not None else views.v_card_design_features(core_tables["cards"], core_tables["types"], rulings_weight)
    return {
        "v_card_design_features": design,
        "v_creature_design_features": views.v_creature_design_features(
            core_tables["card_faces"], core_tables["types"], design
        ),
        "v_color_mechanics": views.v_color_mechanics(core_tables["keywords"], design),
        "v_set_design_profile": views.v_set_design_profile(core_tables["cards"], design, core_tables["sets"]),
    }
