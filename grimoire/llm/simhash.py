"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint bit is 1 where more than half of the text's shingle hashes have it set. Distinct
fingerprints enter an index under every value that one bit of one of their segments changed gives,
and under their own value. Two fingerprints differ in at most two bits exactly when they meet in
such an entry. An entry therefore holds at most 65 fingerprints, kept as one 64-bit mask, and links
them to one of its members after checking the complete distance: a large group of near copies never
turns into all its pairs, and no link between groups is lost.

A null text or one without words has fingerprint zero and links like any other. Repeated rows and
repeated texts share a fingerprint and enter the index once. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm.components import connected_components
from grimoire.llm.tables import documents, saved

_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of the text's shingles, A-Z taken as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle_words + 1)
    joined, set_bits = b" ".join(words), np.zeros(64, np.int64)
    starts, ends = starts[:last].tolist(), ends[-last:].tolist()
    for at in range(0, last, _SHINGLES_AT_ONCE):
        cut = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts[cut], ends[cut], strict=True)], "<u8"
        )
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_key (a hash of the text) and fingerprint (long) of every document."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.pandas_udf(of, "long")("text").alias("fingerprint"))


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints within max_distance (1 or 2) bits of each other."""
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    # Every fingerprint becomes 65 entries: deal them out before they grow, in a number that stays.
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = distinct.select("fingerprint").repartition(partitions, "fingerprint")
    entries = dealt.select("fingerprint", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit"))
    changed = F.when(F.col("bit") < 0, F.lit(0).cast("long")).otherwise(F.expr("shiftleft(1L, bit)"))
    entries = entries.select(F.col("fingerprint").bitwiseXOR(changed).alias("entry"), changed.alias("changed"))
    index = entries.groupBy("entry").agg(
        F.bit_or("changed").alias("changes"), F.min(F.col("changed") != 0).alias("only_changed")
    )
    index = index.where(F.bit_count("changes") >= F.when(F.col("only_changed"), 2).otherwise(1))
    first = F.when(F.col("only_changed"), F.expr("changes & -changes")).otherwise(F.lit(0).cast("long"))
    members = index.select(
        (F.col("entry").bitwiseXOR(first)).alias("a"),
        "entry",
        F.explode(F.expr("filter(transform(sequence(0, 63), b -> shiftleft(1L, b)), m -> (changes & m) <> 0)")).alias("m"),
    )
    links = members.select("a", F.col("entry").bitwiseXOR(F.col("m")).alias("b")).where("a <> b")
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def _marked(docs: DataFrame, shingle_words: int) -> DataFrame:
    return saved(fingerprints(docs, shingle_words), "fingerprints")


def _groups(marked: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """(fingerprint, root) of every distinct fingerprint, and (root, first) with each group's first document."""
    # Documents without doc_id come last; the text's hash orders rows that share a doc_id.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    distinct = marked.groupBy("fingerprint").agg(first.alias("first"))
    roots = connected_components(fingerprint_links(distinct, max_distance))
    placed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    return placed.select("fingerprint", "root"), placed.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id reachable."""
    marked = _marked(docs, shingle_words)
    placed, firsts = _groups(marked, max_distance)
    classes = placed.join(firsts, "root").select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def remove_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """docs with one document of every group of near duplicates, that with the smallest doc_id.

    Different texts that share a doc_id are judged one by one. Rows that repeat both doc_id and text
    stay or go together.
    """
    firsts = _groups(_marked(docs, shingle_words), max_distance)[1].select("first.doc_id", "first.text_key")
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = rows["doc_id"].eqNullSafe(firsts["doc_id"]) & (rows["text_key"] == firsts["text_key"])
    return rows.join(firsts, same, "left_semi").select("document.*")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits from member to member."""
    return near_duplicates(documents(spark, folder))
