"""Document fingerprints from spot signatures: content words that follow common words.

Common words mark spots in running prose, and each spot gives a signature: the chain of the next
content words. Menus, lists and junk have few common words and so weigh little. A fingerprint is the
sorted set of a text's signature hashes, whole, and two fingerprints compare by the Jaccard index of
their sets. Sets whose sizes alone rule the wanted likeness out are never intersected.

The start of a text counts as a spot, so every text with a content word has a signature. Texts
without one (null, empty, only common words) have an empty fingerprint; two such are fully alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire.llm.tables import documents

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "avec dans de des du elle est et il la le les on par pas pour que qui sur un une "
    "al como con del el en es las lo los no para por se su una y"
).split()


def signatures(text: Column, chain_words: int = 2) -> Column:
    """Sorted distinct hashes of the chains of content words that follow common words."""
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # One common word at a time: Java matches a repeated group by recursion, which long runs exhaust.
    spots = F.regexp_replace(plain, "(?<= )(?:" + "|".join(dict.fromkeys(COMMON_WORDS)) + ") ", "*")
    spots = F.regexp_replace(spots, r"^ \**", "*")
    chain = r"\*(?=([^ *]+(?: \**[^ *]+){0,%d}))" % (chain_words - 1)
    chains = F.regexp_extract_all(spots, F.lit(chain), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda x: F.xxhash64(F.translate(x, "*", "")))))


def as_text(signature_set: Column) -> Column:
    return F.array_join(F.transform(signature_set, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard index of two signature sets; 0 without intersecting them if it can't reach `least`."""
    small, large = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    common = F.size(F.array_intersect(one, other))
    return (
        F.when(large == 0, 1.0)
        .when((small == 0) | (small < large * least), 0.0)
        .otherwise(common / F.greatest(F.lit(1), small + large - common))
    )


def with_next(docs: DataFrame, columns: list[str], range_rows: int = 5000, most_ranges: int = 10_000) -> DataFrame:
    """docs with next_<column> of the next document by doc_id; the first follows the last.

    Documents are dealt into ranges of doc_id. The document that opens a range is also put at the
    end of the one before, and the very first at the end of the last, so each range finds its
    successors by itself and texts are shuffled once. Rows without doc_id come first; rows that
    repeat one follow each other in the order of their text's hash.
    """
    n = min(most_ranges, max(1, docs.count() // range_rows))
    place = F.coalesce("doc_id", F.lit(-(2**63)))
    parts = F.array(*[F.lit(i / n) for i in range(n)])
    found = docs.agg(F.percentile_approx(place, parts, 20 * most_ranges).alias("p"), F.min(place).alias("first")).first()
    first, bounds = found["first"], sorted({x for x in found["p"] or [] if x > found["first"]})
    bound = "array(" + ", ".join(f"{x}L" for x in bounds) + ")" if bounds else "cast(array() as array<bigint>)"
    steps = ", ".join(str(1 << b) for b in reversed(range(len(bounds).bit_length())))
    # Number of bounds at or below the place, by bisection.
    own = (
        F.expr(f"aggregate(array({steps}), 0, (low, step) -> if(get({bound}, low + step - 1) <= place, low + step, low))")
        if bounds
        else F.lit(0)
    )
    rows = docs.select(F.struct("*").alias("document"), place.alias("place")).withColumn("own", own)
    opens = F.expr(f"own > 0 and get({bound}, own - 1) = place") if bounds else F.lit(False)
    copies = F.array(
        F.struct(F.col("own").alias("range"), F.lit(0).alias("after")),
        F.when(opens, F.struct((F.col("own") - 1).alias("range"), F.lit(1).alias("after"))),
        F.when(F.col("place") == F.lit(first), F.struct(F.lit(len(bounds)).alias("range"), F.lit(2).alias("after"))),
    )
    rows = rows.select("document", "place", F.explode(F.array_compact(copies)).alias("c")).select("document", "place", "c.*")
    order = Window.partitionBy("range").orderBy("after", "place", F.xxhash64("document.text"))
    following = [F.lead(f"document.{c}").over(order).alias(f"next_{c}") for c in columns]
    found = rows.select("document", "after", *following).where("after = 0")
    return found.select("document.*", *[f"next_{c}" for c in columns])


def edited_likeness(docs: DataFrame, chain_words: int = 2) -> DataFrame:
    """How fingerprints react to an edit: the last quarter of each text replaced by the next one's start.

    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_next(texts.withColumn("set", signatures(F.col("text"), chain_words)), ["text", "set"])
    texts = texts.withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr(
        "concat(substring(text, 1, cast(n_chars - n_chars div 4 as int)), substring(next_text, 1, cast(n_chars div 4 as int)))"
    )
    texts = texts.select("doc_id", "n_chars", edited.alias("edited"), "set", "next_set")
    texts = texts.withColumn("edited_set", signatures(F.col("edited"), chain_words))
    return texts.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("set")).alias("fingerprint"),
        as_text(F.col("edited_set")).alias("edited_fingerprint"),
        likeness(F.col("set"), F.col("edited_set")).alias("near_edited"),
        likeness(F.col("set"), F.col("next_set")).alias("near_next"),
    )


def edited_likeness_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay after an edit."""
    return edited_likeness(documents(spark, folder))
