"""Quality of documents by simple rules and by how far they diverge from the prose of their language.

The rules count words, symbols, repeated lines and repeated runs of three words. A text of too few
words, or of mostly repeated ones, fails.

What passes is compared with references that the documents themselves give: per language in `lang`, how
characters spread over classes (small letters, capitals, digits, blanks, punctuation, symbols, others)
and words over the language's common words and the rest. The Jensen-Shannon distance, 0 for equal
histograms and 1 for disjoint ones, tells shouted, tabular or symbol-ridden text from prose. A document is
judged by its nearest reference, whatever its own `lang`, and each histogram only from a minimum length on,
since short texts spread by chance. References count every document that has a language; without any, the
rules alone decide. A null text has no words. Repeated rows get equal results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm.tables import documents, saved

SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\x0b\f\r"
_PUNCTUATION = b".,;:?!'\"()-"
_CLASSES = 7
_FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _class_of(byte: int) -> int:
    """Character class of a byte that starts a character."""
    if byte >= 0xC0:
        return 6
    if byte in _BLANKS:
        return 3
    if byte in _PUNCTUATION:
        return 4
    char = chr(byte)
    return 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 5


# One column per class; bytes 0x80 to 0xBF continue a character and count for none.
_CLASS_OF_BYTE = np.zeros((256, _CLASSES))
for _byte in [*range(0x80), *range(0xC0, 0x100)]:
    _CLASS_OF_BYTE[_byte, _class_of(_byte)] = 1


def _bytes_seen(raw: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(raw, np.uint8), minlength=256)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(_BLANKS.decode())]
    return len(lines) - len(set(lines))


def repeated_words(words: np.ndarray, kinds: int, length: int = 3) -> int:
    """Words (given as numbers below `kinds`) inside runs of `length` words that occur twice or more."""
    runs = len(words) - length + 1
    if runs < 2:
        return 0
    code, codes = words[:runs], kinds
    for i in range(1, length):
        if codes * kinds >= 1 << 63:
            found, code = np.unique(code, return_inverse=True)
            codes = len(found)
        code, codes = code * kinds + words[i : i + runs], codes * kinds
    _, at, counts = np.unique(code, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(counts[at] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(length):
        covered[twice + i] = True
    return int(covered.sum())


@dataclass
class References:
    """Histograms per language: character classes, and common words with all others in the last column."""

    common: dict[bytes, int]
    classes: np.ndarray
    words: np.ndarray


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, of each row of counts to one reference distribution."""
    rows = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    middle = (rows + reference) / 2

    def bits(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(-1)

    return np.sqrt(np.clip(bits(middle) - (bits(rows) + bits(reference)) / 2, 0, 1))


def language_references(docs: DataFrame, least_share: float = 0.005, least_language: float = 0.01) -> References | None:
    """References of every language with at least `least_language` of the words; None if there is none.

    A language's common words are those with at least `least_share` of its words, so the result stays
    small however large the vocabulary is. Words are counted per batch before they are shuffled.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                words: Counter[bytes] = Counter()
                classes = np.zeros(_CLASSES)
                for text in texts:
                    raw = text.encode()
                    words.update(raw.lower().split())
                    classes += _bytes_seen(raw) @ _CLASS_OF_BYTE
                yield pd.DataFrame({"lang": lang, "word": list(words), "class": -1, "n": list(words.values())})
                yield pd.DataFrame({"lang": lang, "word": None, "class": range(_CLASSES), "n": classes.astype(int)})

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInPandas(tally, "lang string, word binary, class int, n long")
    counts = saved(counts.groupBy("lang", "word", "class").agg(F.sum("n").alias("n")), "word-counts")
    sizes = {x["lang"]: x["n"] for x in _large_languages(counts, least_language).collect()}
    if not sizes:
        return None
    size = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("lang"))
    kept = counts.where(F.col("lang").isin(list(sizes))).where((F.col("class") >= 0) | (F.col("n") >= size * least_share))
    rows = kept.collect()  # per language the classes and at most 1 / least_share words
    languages = sorted(sizes)
    common = {word: i for i, word in enumerate(sorted({bytes(x["word"]) for x in rows if x["class"] < 0}))}
    classes, words = np.zeros((len(languages), _CLASSES)), np.zeros((len(languages), len(common) + 1))
    for row in rows:
        at = languages.index(row["lang"])
        if row["class"] >= 0:
            classes[at, row["class"]] = row["n"]
        else:
            words[at, common[bytes(row["word"])]] = row["n"]
    totals = np.array([sizes[x] for x in languages], float)
    words[:, -1] = totals - words.sum(1)
    return References(common, classes / classes.sum(1, keepdims=True), words / totals[:, None])


def _large_languages(counts: DataFrame, least: float) -> DataFrame:
    """(lang, n): languages with at least the given share of all words, so at most 1 / least rows."""
    sizes = counts.where("class < 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return sizes.where(F.col("n") >= least * F.coalesce(sizes.agg(F.sum("n")).scalar(), F.lit(0)))


def judge_quality(
    docs: DataFrame,
    references: References | None,
    least_words: int = 50,
    most_repeated: float = 0.5,
    most_class_distance: float = 0.25,
    most_word_distance: float = 0.3,
    least_chars: int = 200,
    least_judged_words: int = 100,
) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, class_distance,
    word_distance, base_failed and kept, in a struct column `quality` that replaces any of that name.

    A distance is null where the text is too short to judge it, or without references.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)  # at most 100 languages of 200 words

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            features = np.zeros((len(texts), 5), np.int64)
            classes = np.zeros((len(texts), _CLASSES))
            common = np.zeros((len(texts), len(known.common) + 1 if known else 1))
            for i, text in enumerate(texts):
                if not text:
                    continue
                raw = text.encode()
                seen = _bytes_seen(raw)
                classes[i] = seen @ _CLASS_OF_BYTE
                words = raw.split()
                number = {x: n for n, x in enumerate(dict.fromkeys(words))}
                numbered = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                chars = len(text) - int(seen[list(_BLANKS)].sum())
                symbols = int(seen[list(SYMBOLS)].sum())
                features[i] = len(words), chars, symbols, repeated_lines(text), repeated_words(numbered, len(number))
                if known:
                    places = np.fromiter((known.common.get(x.lower(), -1) for x in number), np.int64, len(number))
                    common[i] = np.bincount(places % common.shape[1], np.bincount(numbered, minlength=len(number)), common.shape[1])
            result = pd.DataFrame(features, columns=[x.split()[0] for x in _FEATURES.split(", ")])
            distances = np.full((len(texts), 2), np.nan)
            if known:
                by_class = np.stack([js_distance(classes, x) for x in known.classes], 1)
                by_word = np.stack([js_distance(common, x) for x in known.words], 1)
                nearest = (by_class + by_word).argmin(1)[:, None]
                distances = np.hstack([np.take_along_axis(x, nearest, 1) for x in (by_class, by_word)])
                distances[classes.sum(1) < least_chars, 0] = np.nan
                distances[features[:, 0] < least_judged_words, 1] = np.nan
            yield result.assign(class_distance=distances[:, 0], word_distance=distances[:, 1])

    found = F.pandas_udf(measure, f"{_FEATURES}, class_distance double, word_distance double")("text")
    q = F.col("quality")
    failed = (q["n_words"] < least_words) | (q["n_repeat_words"] > most_repeated * q["n_words"])
    near = F.lit(True)
    for name, most in {"class_distance": most_class_distance, "word_distance": most_word_distance}.items():
        near = near & F.coalesce(q[name] <= most, F.lit(True))
    judged = docs.drop("quality").select("*", found.alias("quality"))
    return judged.withColumn("quality", q.withField("base_failed", failed).withField("kept", ~failed & near))


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """What the rules count in every document, and whether it is kept."""
    docs = documents(spark, folder)
    judged = judge_quality(docs, language_references(docs)).select("doc_id", "quality.*")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance",
    )
