"""Removing byte strings that occur more than once in a corpus.

Every byte covered by a string of `length` bytes that also starts anywhere else goes, all of its
occurrences included; overlapping occurrences count. Texts are UTF-8, and strings never span two
documents. What stays may therefore start or end inside a character. A null text is empty. A repeated
row is an occurrence like any other, so its text goes from both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from grimoire.llm.repeats import Windows, byte_symbols, covered, known_id, repeated_windows, unpacked
from grimoire.llm.tables import documents


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the bytes that stay."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cut_rows = []
            for packed, repeats in zip(rows["packed"], rows["repeats"], strict=True):
                text = unpacked(packed)
                gone = covered(len(text), repeats, length)
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                cut_rows.append((len(text), int(gone.sum()), spans, kept))
            columns = ["n_bytes", "n_removed", "n_spans", "kept"]
            yield pd.DataFrame(cut_rows, columns=columns).assign(doc=rows["doc"].array)

    found = repeated_windows(docs, Windows(byte_symbols, length, max(1, length // 4)), keep_first=False)
    cut_texts = found.mapInPandas(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut_texts.select(known_id(), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_strings_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document occur elsewhere too, and a digest of what stays."""
    return remove_repeated_strings(documents(spark, folder)).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256"
    )
