"""Scope filter: which cards and sets belong to paper-constructed play.

Card predicates look at every face and treat a missing list or map as empty; each ends in
coalesce(..., false) because `exists` over nulls is three-valued.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grimoire import rules
from grimoire.operators.catalog import latest


def _any(array: Column, pred) -> Column:
    return F.coalesce(F.exists(array, pred), F.lit(False))


def is_funny(faces: Column) -> Column:
    """Any face is marked as a joke card."""
    return _any(faces.getField("isFunny"), lambda x: x)


def has_excluded_layout(faces: Column, layouts: Sequence[str] = rules.DENIED_LAYOUTS) -> Column:
    """Any face's lower-cased layout is on the deny list."""
    return _any(faces.getField("layout"), lambda x: F.lower(x).isin(list(layouts)))


def has_excluded_type(
    faces: Column,
    supertypes: Sequence[str] = rules.DENIED_SUPERTYPES,
    types: Sequence[str] = rules.DENIED_TYPES,
    subtypes: Sequence[str] = rules.DENIED_SUBTYPES,
) -> Column:
    """Any face carries a supertype, type or subtype on that kind's own deny list."""

    def denied(field: str, values: Sequence[str]) -> Column:
        return _any(faces.getField(field), lambda names: _any(names, lambda x: F.lower(x).isin(list(values))))

    return denied("supertypes", supertypes) | denied("types", types) | denied("subtypes", subtypes)


def is_paper_legal(
    faces: Column,
    formats: Sequence[str] = rules.PAPER_FORMATS,
    statuses: Sequence[str] = rules.PLAYABLE_STATUSES,
) -> Column:
    """Some face is Legal or Restricted in a paper format (format any case, status exact)."""
    return _any(
        faces.getField("legalities"),
        lambda formats_of_face: _any(
            F.map_entries(formats_of_face),
            lambda e: F.lower(e.getField("key")).isin(list(formats)) & e.getField("value").isin(list(statuses)),
        ),
    )


def is_unset_only(faces: Column, unsets: Sequence[str] = rules.UNSET_CODES) -> Column:
    """Some face was printed in exactly one set, and that set is a joke set."""
    return _any(
        faces.getField("printings"),
        lambda codes: (F.size(codes) == 1) & F.get(codes, 0).isin(list(unsets)),
    )


@dataclass(frozen=True)
class ScopeLists:
    """The lists behind the exclusion rules; give others to try another scope."""

    layouts: Sequence[str] = rules.DENIED_LAYOUTS
    supertypes: Sequence[str] = rules.DENIED_SUPERTYPES
    types: Sequence[str] = rules.DENIED_TYPES
    subtypes: Sequence[str] = rules.DENIED_SUBTYPES
    formats: Sequence[str] = rules.PAPER_FORMATS
    statuses: Sequence[str] = rules.PLAYABLE_STATUSES
    unsets: Sequence[str] = rules.UNSET_CODES
    manual_sets: Sequence[str] = rules.MANUALLY_EXCLUDED_SETS
    set_types: Sequence[str] = rules.DENIED_SET_TYPES


DEFAULT_LISTS = ScopeLists()


def card_rules(lists: ScopeLists = DEFAULT_LISTS) -> dict[str, Callable[[Column], Column]]:
    """The exclusion rules over a card's faces, in the order in which the first one that holds names the reason."""
    return {
        "funny": is_funny,
        "nonstandard_layout": lambda faces: has_excluded_layout(faces, lists.layouts),
        "nonstandard_type": lambda faces: has_excluded_type(faces, lists.supertypes, lists.types, lists.subtypes),
        "not_paper_playable": lambda faces: ~is_paper_legal(faces, lists.formats, lists.statuses),
        "from_unset": lambda faces: is_unset_only(faces, lists.unsets),
    }


def card_exclusion_reason(faces: Column, lists: ScopeLists = DEFAULT_LISTS) -> Column:
    """First matching exclusion reason of a card, null when it is in scope."""
    return F.coalesce(*[F.when(rule(faces), F.lit(reason)) for reason, rule in card_rules(lists).items()])


def classify_cards(catalog: DataFrame, lists: ScopeLists = DEFAULT_LISTS) -> DataFrame:
    """Current catalog rows with `exclusion_reason` and `kept`, all other columns kept."""
    classified = catalog.select("*", card_exclusion_reason(F.col("faces"), lists).alias("exclusion_reason"))
    return classified.withColumn("kept", F.col("exclusion_reason").isNull())


def card_reasons(entries: DataFrame, lists: ScopeLists = DEFAULT_LISTS) -> DataFrame:
    """card_key, exclusion_reason and kept of every current card; only reasons are merged."""
    reasons = latest(entries, card_exclusion_reason(F.col("faces"), lists).alias("exclusion_reason"))
    return reasons.withColumn("kept", F.col("exclusion_reason").isNull())


def rule_overlap(entries: DataFrame, by_name: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """card_count for every combination of the rules' results over the current cards, 0 included.

    Every rule counts, not only the first match, so the rows tell what dropping a rule would let in. Rules
    take a card's faces; the default is `card_rules()`.
    """
    by_name = card_rules() if by_name is None else by_name
    current = latest(entries, *[rule(F.col("faces")).alias(name) for name, rule in by_name.items()])
    counts = current.groupBy(*by_name).agg(F.count(F.lit(1)).alias("card_count"))
    everything = entries.sparkSession.range(1)
    for name in by_name:
        everything = everything.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias(name))
    return everything.join(counts, list(by_name), "left").select(
        *by_name, F.coalesce("card_count", F.lit(0)).cast("bigint").alias("card_count")
    )


def set_exclusion_reason(
    manual: Sequence[str] = rules.MANUALLY_EXCLUDED_SETS,
    denied_types: Sequence[str] = rules.DENIED_SET_TYPES,
    unsets: Sequence[str] = rules.UNSET_CODES,
) -> Column:
    """First matching exclusion reason of a set record, null when it is in scope."""
    not_playable = (
        F.coalesce(F.col("isOnlineOnly"), F.lit(False))
        | F.lower(F.coalesce(F.col("type"), F.lit(""))).isin(list(denied_types))
        | F.col("code").isin(list(unsets))
    )
    return F.when(F.col("code").isin(list(manual)), F.lit("manually_excluded")).when(
        F.coalesce(not_playable, F.lit(False)), F.lit("not_paper_playable")
    )


def classify_sets(sets: DataFrame, lists: ScopeLists = DEFAULT_LISTS) -> DataFrame:
    """Distinct set records with `exclusion_reason` and `kept`."""
    reason = set_exclusion_reason(lists.manual_sets, lists.set_types, lists.unsets)
    return sets.distinct().select("*", reason.alias("exclusion_reason"), reason.isNull().alias("kept"))


def _rule_list(values: Sequence[str]) -> Column:
    return F.array_sort(F.array(*[F.lit(v) for v in values])) if values else F.array().cast("array<string>")


def filter_audit(
    classified_cards: DataFrame, classified_sets: DataFrame, with_rules: bool = True, lists: ScopeLists = DEFAULT_LISTS
) -> DataFrame:
    """Record counts per entity and outcome (zeros included), with the rule list behind each.

    Reason counts plus kept add up to total. Counting is one global aggregate per entity.
    """
    card_outcomes = ("total", "kept") + rules.CARD_EXCLUSION_REASONS
    set_outcomes = ("total", "kept") + rules.SET_EXCLUSION_REASONS

    def counts(df: DataFrame, outcomes: Sequence[str]) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("total"), F.count_if(F.col("kept")).alias("kept")]
        aggs += [F.count_if(F.col("exclusion_reason") == r).alias(r) for r in outcomes[2:]]
        stacked = ", ".join(f"'{o}', `{o}`" for o in outcomes)
        return df.agg(*aggs).selectExpr(f"stack({len(outcomes)}, {stacked}) as (outcome, record_count)")

    card_lists = {
        "nonstandard_layout": lists.layouts,
        "nonstandard_type": (*lists.supertypes, *lists.types, *lists.subtypes),
        "not_paper_playable": lists.formats,
        "from_unset": lists.unsets,
    }
    set_lists = {
        "manually_excluded": lists.manual_sets,
        "not_paper_playable": (*lists.unsets, *lists.manual_sets),
    }

    def rule_col(mapping: dict) -> Column:
        expr = F.when(F.lit(False), _rule_list(()))
        for outcome, values in mapping.items():
            expr = expr.when(F.col("outcome") == outcome, _rule_list(tuple(sorted(set(values)))))
        return expr.otherwise(_rule_list(()))

    cards = counts(classified_cards, card_outcomes).select(
        F.lit("cards").alias("entity"), "outcome", F.col("record_count").cast("bigint"), rule_col(card_lists).alias("rules")
    )
    sets = counts(classified_sets, set_outcomes).select(
        F.lit("sets").alias("entity"), "outcome", F.col("record_count").cast("bigint"), rule_col(set_lists).alias("rules")
    )
    out = cards.unionByName(sets)
    return out if with_rules else out.drop("rules")


def audit_document(audit: DataFrame, lists: ScopeLists = DEFAULT_LISTS) -> DataFrame:
    """The filter audit as one JSON-ready row: counts per entity and outcome, and the five lists of
    layouts, supertypes, types, subtypes and set codes behind them."""
    names = ("layouts", "supertypes", "types", "subtypes", "unsets")
    return audit.agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("entity") == "cards", F.struct("outcome", "record_count")))
        ).alias("cards"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("entity") == "sets", F.struct("outcome", "record_count")))
        ).alias("sets"),
        F.struct(*[_rule_list(getattr(lists, name)).alias(name) for name in names]).alias("rules"),
    )
