"""Packing documents into training sequences of several permitted lengths by best fit.

A document longer than the longest sequence is cut into full sequences and a remainder. Remainders
are dealt at random into packing groups of bounded size, and each group is packed by one task,
longest piece first. A piece goes into the open sequence that it leaves fullest. If none has room, a
new one opens at the permitted length with the least cost per word, counting the words that the
group's pieces still to be placed can fill it with. A sequence costs a fixed overhead, its length, and
for attention the square of its length. At the end every sequence shrinks to the shortest permitted
length that holds its contents.

Sizes are numbers of words. Documents without words aren't packed. Rows that repeat a doc_id are
packed one by one and told apart by copy. An empty table gives an empty plan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm.tables import documents, saved, word_count

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)

#: Sequence length at which attention costs as much as all other work on a word.
ATTENTION_LENGTH = 24_576


def sequence_cost(length: int, overhead: int) -> float:
    """Cost of training on one sequence, in words of a very short one."""
    return overhead + length + length * length / ATTENTION_LENGTH


class _Pieces:
    """How many pieces of each size are still to be placed."""

    def __init__(self, sizes: np.ndarray):
        self.counts = np.bincount(sizes).tolist()
        self.present = sum(1 << size for size, n in enumerate(self.counts) if n)

    def take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.present ^= 1 << size

    def filling(self, room: int) -> int:
        """Words that go into room when the longest piece that fits is always next."""
        left = longest = room
        while fitting := self.present & ((2 << min(left, longest)) - 1):
            size = fitting.bit_length() - 1
            left -= size * min(left // size, self.counts[size])
            longest = size - 1
        return room - left


def pack(sizes: np.ndarray, lengths: Sequence[int], overhead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number, offset and final sequence length of every piece; no piece exceeds max(lengths)."""
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    opened: list[int] = []
    used: list[int] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a sequence has room for exactly r more words
    waiting = _Pieces(sizes)
    for piece in order.tolist():
        size = int(sizes[piece])
        waiting.take(size)
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            number = len(opened)
            room = min(
                (x for x in lengths if x >= size),
                key=lambda x: (sequence_cost(x, overhead) / (size + waiting.filling(x - size)), x),
            )
            opened.append(room)
            used.append(0)
        sequence[piece], offset[piece] = number, used[number]
        used[number] += size
        if room := room - size:
            with_room.setdefault(room, []).append(number)
            rooms |= 1 << room
    final = np.asarray(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return sequence, offset, final[sequence]


def pack_documents(
    docs: DataFrame, lengths: Sequence[int] = SEQUENCE_LENGTHS, overhead: int = 64, group_pieces: int = 50_000
) -> DataFrame:
    """One row per piece: doc_id, copy, start_word, n_words, sequence_id, offset, sequence_length."""
    longest = max(lengths)
    sized = docs.select("doc_id", word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("copy"))
    sized = saved(sized.where("size > 0"), "pack-sizes")
    groups = max(1, -(-sized.count() // group_pieces))

    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long"))
    pieces = sized.select("doc_id", "copy", "size", F.explode(starts).alias("start_word"))
    pieces = pieces.withColumn("n_words", F.least(F.lit(longest), F.col("size") - F.col("start_word"))).drop("size")
    full = pieces.where(F.col("n_words") == longest).select(
        "doc_id",
        "copy",
        "start_word",
        "n_words",
        F.format_string("%d-%d", "copy", "start_word").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.lit(longest).cast("long").alias("sequence_length"),
    )

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("copy", ignore_index=True)
        number, offset, length = pack(rows["n_words"].to_numpy(), lengths, overhead)
        names = "g" + rows["group"].astype(str) + "-" + pd.Series(number).astype(str)
        return rows.drop(columns="group").assign(sequence_id=names, offset=offset, sequence_length=length)

    rest = pieces.where(F.col("n_words") < longest).withColumn("group", F.pmod(F.xxhash64("copy"), F.lit(groups)))
    return full.union(rest.groupBy("group").applyInPandas(pack_group, full.schema))


def sequence_packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's words go in the training sequences."""
    return pack_documents(documents(spark, folder))
