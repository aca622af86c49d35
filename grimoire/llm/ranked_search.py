"""Ranked search: the best documents for each of a set of queries.

A query's score for a document sums, over its terms, the term's weight (rare terms weigh more) times a
saturating share of its occurrences, which long texts need more of. All but the weights is integer arithmetic,
so results don't depend on order or partitioning.

One pass over the documents keeps only the occurrences of query terms. Each task then goes through its documents
block by block. Per query it groups a block's documents by which terms they hold, as bit masks, bounds every mask
by the most that its terms reach in the block, and scores documents by descending bound until no mask left can
beat the k-th best score so far. Only k documents per query leave a task.

Queries are taken from the driver in groups of at most `group` at a time; each group costs a pass of its own.
A null text has no terms and finds nothing; equal queries count once. Equal documents are ranked each. A null doc_id
ranks before others of the same score. An empty table of either kind gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire.llm.tables import documents, saved

#: Terms are runs of ASCII letters and digits and of everything beyond ASCII; only A-Z are lower-cased.
_TERMS = bytes(ord(chr(x).lower()) if x < 128 and chr(x).isalnum() else x if x >= 128 else 32 for x in range(256))
_NO_ID = -(1 << 63)
_FIRST_SCORED = 64


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERMS).split()


def _occurrences(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, how many terms it has, and the query terms in it with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(number)  # terms of one group of queries

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for rows in batches:
            found = []
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                if terms := terms_of(text):
                    held = [known[x] for x in terms if x in known]
                    held, counts = np.unique(np.array(held, np.int32), return_counts=True)
                    found.append((doc_id, len(terms), held, counts))
            yield pd.DataFrame(found, columns=["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text")
    return rows.mapInPandas(find, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class _Block:
    """Occurrences in a block of documents, by term, each with what one such query term adds to the score."""

    def __init__(self, rows: pd.DataFrame, weights: np.ndarray, documents_found: int, all_terms: int):
        self.ids = rows["doc_id"].to_numpy()
        sizes = rows["terms"].map(len).to_numpy()
        terms, counts = (np.concatenate([*rows[c], np.zeros(0, np.int64)]).astype(np.int64) for c in ("terms", "counts"))
        length = 75 + 25 * rows["n_terms"].to_numpy() * documents_found // all_terms
        parts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, sizes)) * weights[terms]
        order = np.argsort(terms, kind="stable")
        self.docs, self.parts = np.repeat(np.arange(len(rows)), sizes)[order], parts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def term(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.starts[number], self.starts[number + 1])
        return self.docs[at], self.parts[at]

    def best(self, query: dict[int, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """doc_id and score of documents that score at least `least`, among them the k best of the block."""
        held = [(*self.term(t), times) for t, times in query.items()]
        held = [x for x in held if len(x[0])]
        masks = np.zeros((len(self.ids), len(held) // 64 + 1), np.uint64)
        for i, (docs, _, _) in enumerate(held):
            masks[docs, i // 64] |= np.uint64(1 << i % 64)
        if masks.shape[1] == 1:
            distinct, group = np.unique(masks[:, 0], return_inverse=True)
            distinct = distinct[:, None]
        else:
            distinct, group = np.unique(masks, axis=0, return_inverse=True)
        bounds = np.zeros(len(distinct), np.int64)
        for i, (_, parts, times) in enumerate(held):
            bounds += (distinct[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64) * (times * parts.max())
        reach = bounds[group.ravel()]
        order = np.flatnonzero(reach >= least)
        order = order[np.argsort(-reach[order], kind="stable")]
        ids, scores, done, step = [], np.zeros(0, np.int64), 0, _FIRST_SCORED
        while done < len(order) and reach[order[done]] >= least:
            # Whole masks at a time: up to the last document with the same bound.
            last = reach[order[min(done + step, len(order)) - 1]]
            upto = np.searchsorted(-reach[order], -last, side="right")
            docs = np.sort(order[done:upto])
            found = np.zeros(len(docs), np.int64)
            for i, (places, parts, times) in enumerate(held):
                has = (masks[docs, i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(bool)
                found[has] += times * parts[np.searchsorted(places, docs[has])]
            ids.append(self.ids[docs])
            scores = np.concatenate([scores, found])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            done, step = upto, 2 * step
        everything = np.concatenate([*ids, np.zeros(0, np.int64)])
        return everything[scores >= least], scores[scores >= least]


def _search(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(query, doc_id, score): per number in texts, the k best documents of every task."""
    queries = [Counter(terms_of(x)) for x in texts]
    number = {x: i for i, x in enumerate(sorted(set().union(*queries)))}
    found = saved(_occurrences(docs, number), "occurrences")
    n, total = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(number), np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per query term
        weights[row["term"]] = math.floor(1000 * math.log((2 * n + 2) / (2 * row["count"] + 1)))
    numbered = [{number[x]: times for x, times in query.items()} for query in queries]
    shared = docs.sparkSession.sparkContext.broadcast((numbered, weights))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbered, weights = shared.value
        best = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i, query in enumerate(numbered) if query}
        for rows in batches:
            block = _Block(rows, weights, n, total)
            for i, (ids, scores) in best.items():
                least = max(1, int(scores[-1])) if len(scores) == k else 1
                more = block.best(numbered[i], k, least)
                ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
        for i, (ids, scores) in best.items():
            yield pd.DataFrame({"query": i, "doc_id": ids, "score": scores})

    return found.mapInPandas(rank, "query int, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20, group: int = 1000) -> DataFrame:
    """item_id, rank, doc_id and score of the k best documents for every query (item_id, text)."""
    kind = queries.schema["item_id"].dataType
    rows = queries.select("item_id", "text").distinct().toLocalIterator()
    results = docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    while some := list(islice(rows, group)):
        ranked = _search(docs, [x["text"] for x in some], k).withColumn("rank", F.row_number().over(order))
        item = F.array(*[F.lit(x["item_id"]).cast(kind) for x in some])[F.col("query")]
        doc_id = F.nullif("doc_id", F.lit(_NO_ID))
        results = results.union(ranked.where(F.col("rank") <= k).select(item.alias("item_id"), "rank", doc_id.alias("doc_id"), "score"))
    return results


def benchmark_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to every benchmark item, to find items that the corpus gives away."""
    return ranked_search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
