"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words from its weight. Whole epochs of the source come first; the rest
of the budget is filled with documents in the order of Efraimidis and Spirakis: a document of quality
w gets the exponential key -ln(u)/w with u drawn from its doc_id, and the smallest keys win. The
running total of words in that order is built from totals of key ranges, so the order within a
source is only ever sorted range by range, however large the source is. Ranges have equal width in the
logarithm of the key. Quality only shifts that logarithm, so no range gets more than its share of a
source, whatever the qualities are.

Documents without words take nothing. A null source is a source of its own. Rows that repeat a
doc_id have the same key and may both be taken. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire.llm.tables import documents, drawn, saved, word_count

#: Weights of the sources in ascending order of name (null last), repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def letter_share(text: Column) -> Column:
    """A document quality between 0.05 and 1: the share of letters and blanks among its characters."""
    junk = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - junk / F.nullif(F.length(text), F.lit(0))), F.lit(0.05))


def source_targets(
    totals: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.5, most_epochs: float = 2.0
) -> DataFrame:
    """totals (source, source_size) with target, in words.

    The sources divide `share` of all words by weight. A target stops at most_epochs times its
    source's size and what exceeds it is divided anew among the others: sorted by size per weight,
    the sources that stop come first, and the level of the rest follows from running sums.
    The table has one row per source, so its windows are small.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1)))
    ranked = ranked.withColumn("most", F.col("source_size") * float(most_epochs))
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(after))
    levels = levels.withColumn("stops", F.col("level") * F.col("weight") >= F.col("most"))
    common = F.max(F.when(~F.col("stops"), F.col("level"))).over(everything)
    target = F.when(F.col("stops"), F.col("most")).otherwise(common * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def key_range(key: Column, ranges: int = 1024) -> Column:
    """Number of the key's range, in ascending order; a range has at most 1 / (e * ranges) of a source's documents on average."""
    return F.floor(F.log(F.greatest(key, F.lit(1e-30))) * ranges)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = 1.5,
    most_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken (words).

    quality is a positive expression over docs' columns; by default letter_share of the text.
    """
    quality = letter_share(F.col("text")) if quality is None else quality
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), (-F.log(drawn("doc_id", seed=seed)) / quality).alias("key"))
    sized = sized.withColumn("key_range", key_range(F.col("key")))
    sized = saved(sized, "mix-sizes")

    ranges = sized.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "key_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most_epochs)
    ranges = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    ranges = ranges.select("r.*", "source_size", "target")

    placed = sized.alias("d").join(
        ranges.alias("r"),
        F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.key_range") == F.col("r.key_range")),
    ).select("d.*", "range_start", "source_size", "target")
    order = Window.partitionBy("source", "key_range").orderBy("key", "doc_id", "size")
    start = F.col("range_start") + F.coalesce(
        F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    # A document at the edge of the budget is taken when more than half of it fits.
    fits = (F.col("size") > 0) & (F.col("start") + F.col("size") / 2 < rest)
    return (
        placed.withColumns({"start": start, "epochs": epochs})
        .withColumn("copies", F.col("epochs") + fits.cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """docs as the mix takes them: a document taken twice is there twice, one not taken is gone.

    Rows that share a doc_id share the larger number of copies.
    """
    copies = mix_sources(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("document"), "doc_id").alias("d")
    taken = rows.join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mix = mix_sources(documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
