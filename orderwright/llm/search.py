"""Ranked search turned around: the queries are indexed, and the documents stream past them.

A few queries against very many documents need no index of the documents. The terms of the
queries form a small inverted index that every task gets. A document's term counts are looked up
in it, which scores the document for all queries at once, and each query keeps the best documents
so far in a heap of fixed size. The tasks' heaps are merged at the end.

Queries are taken in blocks, because the index goes to every task. More queries take more blocks
of the same size, each with its own passes over the documents, and the results are the same.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwright.llm.tables import read_documents, texts_of
from orderwright.llm.words import ALPHANUMERIC, LOWER, slices, span_hashes, word_spans

#: Characters of query text in one block.
BLOCK_CHARS = 2_000_000
#: Scores held at once, for some documents and all queries of a block.
CELLS = 1 << 20

_FOUND = "item int, doc_id long, score long"


def _terms(texts: pa.Array):
    """Per slice of texts: its first row, all term hashes, and where each text's terms begin."""
    for row, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
        yield row, span_hashes(data, starts, ends), first


def _counts(terms: np.ndarray, first: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term number, occurrences) of the vocabulary's terms, by text."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    place = np.flatnonzero(vocabulary[at] == terms)
    text = np.searchsorted(first, place, "right") - 1
    pair, n = np.unique(text * len(vocabulary) + at[place], return_counts=True)
    return pair // len(vocabulary), pair % len(vocabulary), n


@dataclass
class Index:
    """The queries that hold each term (``items[first[t]:first[t + 1]]``), and how often."""

    vocabulary: np.ndarray
    first: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    n_items: int


def index_queries(texts: list[str]) -> Index | None:
    """The inverted index of some queries, or None if they hold no term."""
    postings: Counter[tuple[int, int]] = Counter()
    for row, terms, first in _terms(pa.array(texts, pa.string())):
        for i in range(len(first) - 1):
            postings.update((term, row + i) for term in terms[first[i] : first[i + 1]].tolist())
    if not postings:
        return None
    pairs = sorted(postings)
    vocabulary, first = np.unique(np.array([term for term, _ in pairs], np.uint64), return_index=True)
    items, repeats = np.array([item for _, item in pairs]), np.array([postings[p] for p in pairs])
    return Index(vocabulary, np.append(first, len(pairs)), items, repeats, len(texts))


def _measure(vocabulary: np.ndarray):
    """Counts, per task: documents with terms (row -1), all terms (-2), and documents by term."""

    def run(batches):
        holding, documents, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for _, terms, first in _terms(batch["text"]):
                documents += int((np.diff(first) > 0).sum())
                total += len(terms)
                holding += np.bincount(_counts(terms, first, vocabulary)[1], minlength=len(vocabulary))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([[-1, -2], held])), pa.array(np.concatenate([[documents, total], holding[held]]))], ["term", "n"]
        )

    return run


class Heaps:
    """The ``k`` best documents of every query so far: highest score first, then least doc_id."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.least = np.ones(n_items, np.int64)  # scores below this cannot enter
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def update(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = (np.concatenate(x) for x in ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = rank < self.k
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        full = rank == self.k - 1
        self.least[item[full]] = score[full]


def _search(index: Index, weights: np.ndarray, documents: int, total: int, k: int):
    def run(batches):
        heaps = Heaps(index.n_items, k)
        step = max(1, CELLS // index.n_items)
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, terms, first in _terms(batch["text"]):
                text, term, tf = _counts(terms, first, index.vocabulary)
                length = 100 - 75 + (75 * np.diff(first) * documents) // total
                worth = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * length[text]))
                for low in range(0, len(first) - 1, step):
                    high = min(low + step, len(first) - 1)
                    a, b = np.searchsorted(text, [low, high])
                    n = index.first[term[a:b] + 1] - index.first[term[a:b]]
                    posting = np.repeat(index.first[term[a:b]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                    scores = np.zeros((high - low) * index.n_items, np.int64)
                    cell = np.repeat(text[a:b] - low, n) * index.n_items + index.items[posting]
                    np.add.at(scores, cell, np.repeat(worth[a:b], n) * index.repeats[posting])
                    scores = scores.reshape(high - low, index.n_items)
                    doc, item = np.nonzero(scores >= heaps.least)
                    if len(doc):
                        heaps.update(item, ids[row + low + doc], scores[doc, item])
        yield pa.RecordBatch.from_arrays([pa.array(heaps.item, pa.int32()), pa.array(heaps.doc), pa.array(heaps.score)], ["item", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each query.

    ``queries`` has ``item_id`` and ``text``. Equal rows count as one query; different texts under
    one id are ranked together, as one query with the terms of all. Queries without an id, without
    terms or without a match have no rows. Terms are runs of ASCII letters, digits and non-ASCII
    characters, A-Z in lower case. Rare terms weigh more, repeated ones in a document less and
    less, and long documents are marked down. Documents without a doc_id count for the weights but
    are not returned, and a null text has no terms."""
    spark, texts = docs.sparkSession, texts_of(docs)
    items = queries.where("item_id IS NOT NULL AND text IS NOT NULL").selectExpr("item_id", "cast(text as string) as text").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK_CHARS)
    found = spark.createDataFrame([], items.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for block in range(blocks):
        by_id: dict = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():  # BLOCK_CHARS or so
            by_id[item_id] = f"{by_id.get(item_id, '')} {text}"
        index = index_queries([*by_id.values()])
        if index is None:
            continue
        counted = texts.select("text").mapInArrow(_measure(index.vocabulary), "term long, n long").groupBy("term").agg(F.sum("n"))
        counts = dict(map(tuple, counted.collect()))  # a row for each term of the block
        documents, total = counts.get(-1, 0), counts.get(-2, 0)
        weights = [floor(1000 * log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(index.vocabulary))]
        heaps = texts.where("doc_id IS NOT NULL").mapInArrow(_search(index, np.array(weights), documents, max(total, 1), k), _FOUND)
        best = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        merged = heaps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([*enumerate(by_id)], items.select(F.lit(0).alias("item"), "item_id").schema)
        found = found.unionByName(merged.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return found


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
