"""Language of documents by a linear-chain conditional random field over their words.

Every word gets a score per language from the character trigrams around its letters, its first and
last letters and the word itself, all looked up in one hashed weight table. Learned transition
scores tie neighboring words together, and forward-backward gives each word's probability of being
in each language. A document's language is the one with the highest mean over its words, so text
that switches languages is labeled word by word and judged as a whole.

The model learns from about `sample` labeled documents, never over twice as many, of at most 20,000
characters, drawn evenly over the languages. Chains of several documents in different languages teach it where languages
switch. Text that is null or has no letter is `und` with score 0; so is every text if nothing is
labeled. Repeated rows get equal predictions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm.tables import documents, drawn

UNKNOWN = "und"
_BITS = 18
_LETTERS_ONLY = bytes(x if x >= 128 or chr(x).isalpha() else 32 for x in range(256))
_BYTES_AT_ONCE = 6_000_000


@dataclass
class Words:
    """Feature slots of the words of several texts: one per letter, three per word."""

    counts: np.ndarray
    letters: np.ndarray
    first_letter: np.ndarray
    whole: np.ndarray

    @staticmethod
    def of(texts: list[str]) -> Words:
        parts = [b"  " + x.lower().encode().translate(_LETTERS_ONLY) + b"  " for x in texts]
        codes = np.frombuffer(b"".join(parts), np.uint8)
        letter = codes != 32
        edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(x) for x in parts])
        counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        at = np.flatnonzero(letter)
        grams = _mix(codes, at, (-1, 0, 1))
        first_letter = np.concatenate([[0], np.cumsum(ends - starts)[:-1]]) if len(starts) else starts
        word = np.add.reduceat(grams * np.uint32(0x9E3779B1), first_letter, dtype=np.uint32) if len(starts) else grams[:0]
        long = ends - starts >= 3
        prefix = np.where(long, _mix(codes, starts, (-1, 0, 1, 2)), word)
        suffix = np.where(long, _mix(codes, ends, (0, -1, -2, -3)), word)
        whole = np.stack([word * np.uint32(0x85EBCA6B), prefix ^ np.uint32(0x5BD1E995), suffix])
        return Words(counts, _slot(grams), first_letter, _slot(whole))


def _mix(codes: np.ndarray, at: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    value = np.zeros(len(at), np.uint32)
    for offset in offsets:
        value = (value + codes[at + offset]) * np.uint32(0x01000193)
        value ^= value >> np.uint32(15)
    return value


def _slot(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint32(0xC2B2AE35)) >> np.uint32(32 - _BITS)).astype(np.int32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        if not len(words.first_letter):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.weights[words.letters], words.first_letter, axis=0)
        for slots in words.whole:
            scores += self.weights[slots]
        return scores

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language number and mean probability for texts that have letters."""
        words = Words.of(texts)
        marginals, _ = forward_backward(self.scores(words), words.counts, self.transitions)
        means = np.add.reduceat(marginals, np.cumsum(words.counts) - words.counts, axis=0) / words.counts[:, None]
        best = means.argmax(1)
        return best, np.clip(means[np.arange(len(best)), best], 0, 1)


def forward_backward(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected number of each transition.

    All chains advance together, longest first, so a step works on those that are still running.
    """
    likely = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    step = np.exp(transitions)
    longest_first = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[longest_first]
    running = np.searchsorted(-counts[longest_first], -np.arange(1, counts.max(initial=0) + 1), side="right")
    ahead, behind = np.empty_like(likely), np.ones_like(likely)
    state = None
    for t, n in enumerate(running):
        at = starts[:n] + t
        state = likely[at] if state is None else (state[:n] @ step) * likely[at]
        state /= state.sum(1, keepdims=True)
        ahead[at] = state
    for t in range(len(running) - 2, -1, -1):
        after = starts[: running[t + 1]] + t + 1
        state = (likely[after] * behind[after]) @ step.T
        behind[after - 1] = state / state.sum(1, keepdims=True)
    marginals = ahead * behind
    marginals /= marginals.sum(1, keepdims=True)
    inner = np.ones(len(likely), bool)
    inner[(np.cumsum(counts) - 1)[counts > 0]] = False
    here = np.flatnonzero(inner)
    come = likely[here + 1] * behind[here + 1]
    norm = ((ahead[here] @ step) * come).sum(1, keepdims=True)
    return marginals, step * ((ahead[here] / norm).T @ come)


def train(texts: list[str], labels: list[str], epochs: int = 4, chain: int = 4, rate: float = 0.3) -> LanguageModel:
    """Fit weights and transitions by adaptive gradient steps on the chains' log-likelihood."""
    languages = sorted(set(labels))
    k = len(languages)
    model = LanguageModel(languages, np.zeros((1 << _BITS, k), np.float32), np.zeros((k, k), np.float32))
    squares, transition_squares = np.full_like(model.weights, 1e-3), np.full((k, k), 1e-3)
    gold_of = np.array([languages.index(x) for x in labels], np.int64)
    size = chain * 16
    for _ in range(epochs):
        for at in range(0, len(texts), size):
            words = Words.of(texts[at : at + size])
            gold = np.repeat(gold_of[at : at + size], words.counts)
            counts = np.add.reduceat(words.counts, np.arange(0, len(words.counts), chain))
            if not len(gold):
                continue
            marginals, expected = forward_backward(model.scores(words), counts, model.transitions)
            missing = np.eye(k, dtype=np.float32)[gold] - marginals
            by_letter = np.repeat(missing, np.diff(words.first_letter, append=len(words.letters)), axis=0)
            slots = np.concatenate([words.letters, *words.whole])
            values = np.concatenate([by_letter, *[missing] * len(words.whole)])
            gradient = np.stack([np.bincount(slots, values[:, j], 1 << _BITS) for j in range(k)], 1) / len(gold)
            squares += gradient**2
            model.weights += (rate * gradient / np.sqrt(squares)).astype(np.float32)
            inner = np.ones(len(gold), bool)
            inner[(np.cumsum(counts) - 1)[counts > 0]] = False
            seen = np.zeros((k, k))
            here = np.flatnonzero(inner)
            np.add.at(seen, (gold[here], gold[here + 1]), 1)
            gradient = (seen - expected) / len(gold)
            transition_squares += gradient**2
            model.transitions += (rate * gradient / np.sqrt(transition_squares)).astype(np.float32)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of all, by checksum of the doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_language_model(docs: DataFrame, sample: int = 1200) -> LanguageModel | None:
    """A model of the labeled documents that aren't held out; None if there are none."""
    labeled = docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("lang").isNotNull())
    labeled = labeled.where("length(text) between 1 and 20000")
    sizes = {x["lang"]: x["count"] for x in labeled.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample / len(sizes) / n)])
    some = labeled.where(drawn("doc_id", seed=5) <= F.element_at(share, F.col("lang")))
    rows = some.select("text", "lang", "doc_id").limit(2 * sample).collect()
    rows.sort(key=lambda x: (x["doc_id"] * 0x9E3779B1 % (1 << 32), x["text"]))
    return train([x["text"] for x in rows], [x["lang"] for x in rows])


def predicted_language(docs: DataFrame, model: LanguageModel | None) -> Column:
    """A struct column (lang_pred, score) over the text column."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB for four languages

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            rows = [i for i, x in enumerate(texts) if x and shared.value and any(map(str.isalpha, x))]
            for some in _slices(rows, texts):
                best, score = shared.value.predict([texts.iat[i] for i in some])
                names[some], scores[some] = np.array(shared.value.languages, object)[best], score
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return F.pandas_udf(predict, "lang_pred string, score double")("text")


def _slices(rows: list[int], texts: pd.Series) -> Iterator[list[int]]:
    """rows in runs of a bounded total length, a longer text by itself."""
    some: list[int] = []
    total = 0
    for i in rows:
        if some and total + len(texts.iat[i]) > _BYTES_AT_ONCE:
            yield some
            some, total = [], 0
        some.append(i)
        total += len(texts.iat[i])
    if some:
        yield some


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, held_out, lang_pred, score of every document."""
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted_language(docs, model).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def keep_known_languages(docs: DataFrame, model: LanguageModel | None, least_score: float = 0.3) -> DataFrame:
    """docs whose words are mostly in one of the model's languages."""
    found = docs.select(F.struct("*").alias("document"), predicted_language(docs, model).alias("p"))
    return found.where((F.col("p.lang_pred") != UNKNOWN) & (F.col("p.score") >= least_score)).select("document.*")


def language_id_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labeled ones that aren't held out."""
    docs = documents(spark, folder)
    return identify_languages(docs, fit_language_model(docs))
