"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns find each kind by itself. They miss numbers that run into others: a card number
followed by another number reads as one long number and fails its check digit. A semi-Markov
conditional random field finds these. Runs of digit groups are cut into segments of at most
seven groups, features of a whole segment (check digit, length, separators, what it touches) score
it as a card, IP address or phone number, and dynamic programming picks boundaries and kinds
together. The spans of the strict patterns always stay; the model adds segments that touch none.

Its weights are learned from the strict patterns' own finds in a sample of documents
with long numbers. Without such finds nothing is added. A null text is empty. Repeated rows give equal spans.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm.tables import documents, drawn

KINDS = ("email", "ip", "card", "phone")
MOST_GROUPS = 7

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Starts only where digits do and never gives digits back, so long runs of digits take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_RUN = re.compile(r"[+(]?[0-9]+(?:[\x20().+-]{1,2}[0-9]+)*")
_GROUP = re.compile(r"[0-9]+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def _is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            end = found.end()
            yield "email", start, end
        at = text.find("@", at + 1)


def strict_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the strict patterns, by kind and start."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(re.sub("[ -]", "", m[0]))]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


class Segment(NamedTuple):
    first: int
    last: int
    span: Span
    features: np.ndarray


def _segments(text: str, start: int, end: int) -> tuple[int, list[Segment]]:
    """Number of digit groups in a run, and every segment of them that can be an entity."""
    groups = [m.span() for m in _GROUP.finditer(text, start, end)]
    found = []
    for i in range(len(groups)):
        for j in range(i, min(i + MOST_GROUPS, len(groups))):
            parts = groups[i : j + 1]
            digits = "".join(text[s:e] for s, e in parts)
            if len(digits) > 19:
                break
            gaps = [text[a[1] : b[0]] for a, b in pairwise(parts)]
            opening = parts[0][0] - (parts[0][0] > start and text[parts[0][0] - 1] in "+(")
            marked = text[opening] in "+("
            touches = [i > 0, j + 1 < len(groups)]
            shape = [1.0, len(set(gaps)) <= 1, len({e - s for s, e in parts}) == 1, *touches, text[opening] == "+"]
            kinds = []
            if len(parts) == 4 and gaps == ["."] * 3 and all(e - s < 4 and int(text[s:e]) < 256 for s, e in parts):
                kinds.append(("ip", parts[0][0]))
            if set(gaps) <= {" ", "-"} and _is_card(digits):
                kinds.append(("card", parts[0][0]))
            if marked and 8 <= len(digits) <= 15:
                kinds.append(("phone", opening))
            for kind, at in kinds:
                features = np.zeros((len(KINDS), len(shape)))
                features[KINDS.index(kind)] = shape
                found.append(Segment(i, j + 1, (kind, at, parts[-1][1]), features.ravel()))
    return len(groups), found


def _posteriors(n: int, segments: list[Segment], weights: np.ndarray) -> list[float]:
    """Probability of each segment among all ways to cut n groups into segments and single groups."""
    scores = [float(x.features @ weights) for x in segments]
    ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
    for at in range(1, n + 1):
        ahead[at] = np.logaddexp.reduce([ahead[at - 1], *(ahead[x.first] + s for x, s in zip(segments, scores, strict=True) if x.last == at)])
    for at in range(n - 1, -1, -1):
        behind[at] = np.logaddexp.reduce([behind[at + 1], *(behind[x.last] + s for x, s in zip(segments, scores, strict=True) if x.first == at)])
    return [math.exp(ahead[x.first] + s + behind[x.last] - ahead[n]) for x, s in zip(segments, scores, strict=True)]


def train(texts: list[str], rounds: int = 60, rate: float = 0.5) -> np.ndarray | None:
    """Weights that make the strict patterns' spans likely; None if there are none."""
    runs = []
    for text in texts:
        gold = set(strict_spans(text))
        runs += [(n, s, [x.span in gold for x in s]) for m in _RUN.finditer(text) for n, s in [_segments(text, *m.span())] if s and n < 64]
    if not any(any(gold) for _, _, gold in runs):
        return None
    weights = np.zeros_like(runs[0][1][0].features)
    for _ in range(rounds):
        slope = -0.01 * weights
        for n, segments, gold in runs:
            for segment, right, likely in zip(segments, gold, _posteriors(n, segments, weights), strict=True):
                slope += (right - likely) * segment.features / len(runs)
        weights += rate * slope * 4
    return weights


def added_spans(text: str, strict: list[Span], weights: np.ndarray) -> list[Span]:
    """Segments of the likeliest cut of every run of digits that touch no strict span."""
    added = []
    for run in _RUN.finditer(text):
        if run.end() - run.start() < 7:
            continue
        if any(s <= run.start() and run.end() <= e for _, s, e in strict):
            continue
        n, segments = _segments(text, *run.span())
        ending: dict[int, list[Segment]] = {}
        for segment in segments:
            ending.setdefault(segment.last, []).append(segment)
        best: list[tuple[float, Segment | None]] = [(0.0, None)]
        for at in range(1, n + 1):
            ways = [(best[x.first][0] + float(x.features @ weights), x) for x in ending.get(at, [])]
            best.append(max([(best[at - 1][0], None), *ways], key=lambda way: way[0]))
        at = n
        while at > 0:
            segment = best[at][1]
            at = segment.first if segment else at - 1
            if segment and not any(s < segment.span[2] and segment.span[1] < e for _, s, e in strict):
                added.append(segment.span)
    return added


def fit_span_model(docs: DataFrame, sample: int = 500) -> np.ndarray | None:
    """Weights learned from about `sample` documents with long numbers, never over twice as many, of at most 20,000 characters."""
    some = docs.where(F.length("text") <= 20_000).where(F.col("text").rlike(r"[0-9][0-9 .()-]{6}"))
    share = sample / max(1, some.count())
    some = some.where(drawn("text", seed=3) <= share).select("text").limit(2 * sample)
    return train(sorted(x["text"] for x in some.collect()))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:])))


def find_personal_data(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """doc_id, a count per kind and base_sha256 of the strict spans, and all spans as text.

    Spans are written kind:start:end, in code points, by kind and start.
    """

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                strict = strict_spans(text or "")
                more = added_spans(text, strict, weights) if text and weights is not None and _DIGIT.search(text) else []
                counts = [sum(x[0] == kind for x in strict) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(_written(strict).encode()).hexdigest(), _written(strict + more)))
            yield pd.DataFrame(rows, columns=[*(f"n_{x}" for x in KINDS), "base_sha256", "spans"])

    schema = ", ".join(f"n_{x} long" for x in KINDS) + ", base_sha256 string, spans string"
    return docs.select("doc_id", F.pandas_udf(find, schema)("text").alias("found")).select("doc_id", "found.*")


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    docs = documents(spark, folder)
    return find_personal_data(docs, fit_span_model(docs))
