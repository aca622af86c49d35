"""Removing passages that an earlier document, or an earlier part of the same one, already has.

A passage is a window of `length` consecutive words. A word goes if a window over it has occurred
before, by doc_id and then by position; windows are judged on the input, so overlapping repeats go
whole. A null or short text stays as it is. Equal rows count as one document; different texts under one
doc_id, or without any, are documents of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from grimoire.llm.repeats import Windows, covered, known_id, repeated_windows, unpacked, word_symbols
from grimoire.llm.tables import documents


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text, the words that stay joined by blanks."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cut_rows = []
            for packed, repeats in zip(rows["packed"], rows["repeats"], strict=True):
                words = unpacked(packed).split()
                gone = covered(len(words), repeats, length)
                kept = b" ".join(w for w, x in zip(words, gone.tolist(), strict=True) if not x)
                cut_rows.append((len(words), int(gone.sum()), kept.decode()))
            yield pd.DataFrame(cut_rows, columns=["n_words", "n_removed", "kept_text"]).assign(doc=rows["doc"].array)

    found = repeated_windows(docs, Windows(word_symbols, length, max(1, length // 3)), keep_first=True)
    cut_texts = found.mapInPandas(cut, "doc long, n_words long, n_removed long, kept_text string")
    return cut_texts.select(known_id(), "n_words", "n_removed", "kept_text")


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of what stays."""
    return remove_repeated_passages(documents(spark, folder)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) as kept_sha256"
    )
