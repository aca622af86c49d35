"""Finding every window of a text that occurs more than once in a corpus.

A text is a sequence of symbols, bytes or words, and a window is a fixed number of them. Comparing
all windows would shuffle many times the corpus, so neighboring windows travel together:

1. A window's anchor is the short string in it with the smallest hash. Neighboring windows with the
   same anchor, at the same place, form a stretch, and a stretch is one row of two hashes: anchor and whole content.
   Equal windows have equal anchors. Inside a repeated passage whole stretches are equal.
2. Only where an anchor occurs with different contents, at the edges of passages and of edits, are
   single windows hashed and compared, one stretch of each content.

A frequent line gives one anchor to a large share of all stretches. Such anchors are split by content,
and frequent contents once more by place. The first stretch of each part then counts as an edge, so
its windows still meet those of the other parts.

Texts travel compressed. An edge window is known by two independent hashes, 96 bits together: with 64 bits,
millions of different windows among 10**13 would pass for equal. A stretch adds fewer bits to its two hashes.

A text is known by its doc_id, and where different texts share one or have none, by a hash as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grimoire.llm.tables import saved

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHECK_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES_AT_ONCE = 2_000_000
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_NO_ID = -(2**63)

#: Anchors and contents with over this share of all stretches are split into parts of about that size.
HOT_SHARE = 0.001
_BUCKETS = 1 << 16


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class StringHashes:
    """64-bit hashes of any substrings of a sequence of symbol values, other ones for every base."""

    def __init__(self, values: np.ndarray, base: np.uint64 = _BASE):
        self.totals = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self.totals[1:])
        self.shifts = _powers(np.uint64(pow(int(base), -1, 1 << 64)), len(values) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self.totals[ends] - self.totals[starts]) * self.shifts[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        return mixed


def _checks(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, bits: int) -> np.ndarray:
    """Short hashes of substrings that tell apart different ones with an equal 64-bit hash."""
    return (StringHashes(values, _CHECK_BASE).of(starts, ends) >> np.uint64(64 - bits)).astype(np.int32)


def byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbol values of the texts' bytes, and the number of symbols of each text."""
    return _BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)], np.array([len(x) for x in texts], np.int64)


def word_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbol values of the texts' words, and the number of words of each text."""
    codes = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    inside = ~_BLANK[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    text_ends = np.cumsum([len(x) + 1 for x in texts])
    counts = np.diff(np.searchsorted(edges[::2], text_ends), prepend=0)
    return StringHashes(_BYTE_VALUES[codes]).of(edges[::2], edges[1::2]), counts


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighboring values, from running minima of whole blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


@dataclass(frozen=True)
class Windows:
    """Which windows to look for: symbols of a list of texts, window length and anchor length."""

    symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    length: int
    anchor: int

    def stretches(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Text number, first window, number of windows, anchor, content hash and its check of every stretch."""
        values, counts = self.symbols(texts)
        none = np.zeros(0, np.int64)
        if len(values) < self.length:
            return (none,) * 6
        hashes = StringHashes(values)
        short = hashes.of(slice(None, -self.anchor), slice(self.anchor, None))
        # The low bits hold the place: of equal anchors the first counts.
        bits = np.uint64(len(short).bit_length())
        placed = (short >> bits << bits) | np.arange(len(short), dtype=np.uint64)
        anchors = smallest_ahead(placed, self.length - self.anchor + 1) & ((np.uint64(1) << bits) - np.uint64(1))
        ends = np.cumsum(counts)
        text = np.repeat(np.arange(len(counts)), counts)[: len(anchors)]
        whole = np.arange(len(anchors)) + self.length <= ends[text]
        new = whole.copy()
        new[1:] &= (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(new)
        if not len(starts):
            return (none,) * 6
        sizes = np.add.reduceat(whole.astype(np.int64), starts)
        stops = starts + sizes + self.length - 1
        content, check = hashes.of(starts, stops), _checks(values, starts, stops, bits=16)
        text = text[starts]
        first = starts - (ends - counts)[text]
        return text, first, sizes, short[anchors[starts]].view(np.int64), content.view(np.int64), check


def _slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start, total = 0, 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > _BYTES_AT_ONCE:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc, version, text): version is a hash of the text where different texts may share doc, or else 0.

    Ids are looked up by hash bucket, so the table of shared ones stays small however many there are.
    """
    doc = F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc")
    bucket = F.pmod(F.xxhash64("doc"), F.lit(_BUCKETS))
    texts = docs.select(doc, "text")
    versions = texts.groupBy("doc").agg(F.min(F.xxhash64("text")).alias("least"), F.max(F.xxhash64("text")).alias("most"))
    shared = saved(versions.where("least != most").select(bucket.alias("shared")).distinct(), "shared-ids")
    version = F.when(F.col("shared").isNotNull(), F.xxhash64("text")).otherwise(F.lit(0)).alias("version")
    return texts.join(F.broadcast(shared), bucket == F.col("shared"), "left").select("doc", version, "text")


def known_id() -> Column:
    """doc_id of a row that carries it as doc, where no id is a number too."""
    return F.nullif(F.col("doc"), F.lit(_NO_ID)).alias("doc_id")


def _compressed(texts: DataFrame) -> DataFrame:
    def compress(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pack = zstandard.ZstdCompressor(level=1).compress
            yield pd.Series([pack((x or "").encode()) for x in batch], dtype=object)

    return texts.select("doc", "version", F.pandas_udf(compress, "binary")("text").alias("packed"))


def unpacked(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def _stretch_rows(keyed: DataFrame, windows: Windows) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [(x or "").encode() for x in rows["text"]]
            for a, b in _slices(texts):
                text, first, size, anchor, content, check = windows.stretches(texts[a:b])
                doc, version = (rows[x].to_numpy()[a:b][text] for x in ("doc", "version"))
                yield pd.DataFrame(
                    {"doc": doc, "version": version, "first": first, "size": size, "anchor": anchor, "content": content, "check": check}
                )

    return keyed.mapInPandas(find, "doc long, version long, first int, size int, anchor long, content long, check int")


def _hot_buckets(rows: DataFrame) -> DataFrame:
    """(of, bucket, parts): hash buckets of anchors and contents to split. At most 2 / HOT_SHARE rows."""
    keys = F.array(*[F.struct(F.lit(c).alias("of"), F.pmod(c, F.lit(_BUCKETS)).alias("bucket")) for c in ("anchor", "content")])
    counts = rows.select(F.explode(keys).alias("key")).groupBy("key.of", "key.bucket").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("of"))
    return counts.select("of", "bucket", F.ceil(share / HOT_SHARE).alias("parts")).where("parts > 1")


def _with_parts(rows: DataFrame) -> DataFrame:
    """rows with `split`, whether their anchor or content is split, and `part`, the part they belong to."""
    hot = saved(_hot_buckets(rows), "hot-stretches")
    for key in ("anchor", "content"):
        parts = hot.where(F.col("of") == key).select(F.col("bucket").alias(f"{key}_bucket"), F.col("parts").alias(f"{key}_parts"))
        rows = rows.join(F.broadcast(parts), F.pmod(key, F.lit(_BUCKETS)) == F.col(f"{key}_bucket"), "left")
    by_content = F.coalesce(F.pmod("content", "anchor_parts"), F.lit(0))
    by_place = F.coalesce(F.pmod(F.xxhash64("doc", "version", "first"), "content_parts"), F.lit(0))
    return rows.select(
        "doc", "version", "first", "size", "anchor", "content", "check",
        F.coalesce("anchor_parts", "content_parts").isNotNull().alias("split"),
        (by_content * int(2 / HOT_SHARE) + by_place).alias("part"),
    )


def _edge_windows(texts: DataFrame, windows: Windows) -> DataFrame:
    """(doc, version, first, window, check): both hashes of every window in the edge stretches of texts."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for doc, version, packed, edges in rows[["doc", "version", "packed", "edges"]].itertuples(index=False):
                values, _ = windows.symbols([unpacked(packed)])
                firsts = np.array([x["first"] for x in edges], np.int64)
                sizes = np.array([x["size"] for x in edges], np.int64)
                at = np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                hashes = StringHashes(values).of(at, at + windows.length)
                place = _checks(values, at, at + windows.length, bits=32).astype(np.int64) << 32 | at
                yield pd.DataFrame({"doc": doc, "version": version, "place": place, "window": hashes.view(np.int64)})

    # A window's position and check are shuffled as one number, which takes less room than two.
    found = texts.mapInPandas(find, "doc long, version long, place long, window long").repartition("window")
    first = F.col("place").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("first")
    return found.select("doc", "version", first, "window", F.shiftright("place", 32).cast("int").alias("check"))


def repeated_windows(docs: DataFrame, windows: Windows, keep_first: bool) -> DataFrame:
    """docs' doc (see known_id) and packed text with `repeats`, (first, size) runs of windows that occur elsewhere.

    With keep_first a window's earliest occurrence, by doc_id and position, isn't among them. Rows
    without doc_id come first, different texts under one doc_id follow each other, and equal rows
    have the same place. `repeats` is null for documents without repeats.
    """
    texts = _keyed(docs)
    key = ["doc", "version"]
    place = F.struct(*key, "first")
    same = Window.partitionBy("anchor", "part", "content", "check")
    rows = _with_parts(_stretch_rows(texts, windows)).select(
        "*",
        F.count(F.lit(1)).over(Window.partitionBy("anchor", "part")).alias("anchors"),
        F.count(F.lit(1)).over(same).alias("copies"),
        (F.min(place).over(same) == place).alias("is_first"),
    )
    edge = F.col("is_first") & (F.col("split") | (F.col("copies") < F.col("anchors")))
    repeated = ~F.col("is_first") if keep_first else F.col("copies") > 1
    stretch = F.struct("first", "size")
    found = rows.where("split or anchors > 1").select(*key, F.when(repeated, stretch).alias("whole"), F.when(edge, stretch).alias("edge"))
    found = found.where("whole is not null or edge is not null")
    # Equal rows find the same stretches: as sets they don't add up.
    found = saved(found.groupBy(key).agg(F.collect_set("whole").alias("whole"), F.collect_set("edge").alias("edges")), "stretches")

    with_edges = _compressed(texts).join(found.where("size(edges) > 0").select(*key, "edges"), key)
    equal = Window.partitionBy("window", "check")
    single = _edge_windows(with_edges, windows)
    if keep_first:
        single = single.select(*key, "first", (F.min(place).over(equal) != place).alias("repeated"))
    else:
        single = single.select(*key, "first", (F.count(F.lit(1)).over(equal) > 1).alias("repeated"))
    single = single.where("repeated").groupBy(key).agg(F.collect_set(F.struct("first", F.lit(1).alias("size"))).alias("single"))
    runs = found.select(*key, "whole").join(single, key, "full").select(
        *key,
        F.concat(F.coalesce("whole", F.array().cast("array<struct<first:int,size:int>>")),
                 F.coalesce("single", F.array().cast("array<struct<first:int,size:int>>"))).alias("repeats"),
    )
    return _compressed(texts).join(runs.where("size(repeats) > 0"), key, "left").select("doc", "packed", "repeats")


def covered(n: int, repeats: list | None, length: int) -> np.ndarray:
    """Which of n symbols lie in one of the repeated windows."""
    change = np.zeros(n + 1, np.int64)
    if repeats is not None and len(repeats):
        first = np.array([x["first"] for x in repeats], np.int64)
        size = np.array([x["size"] for x in repeats], np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + size + length - 1, -1)
    return np.cumsum(change[:n]) > 0
