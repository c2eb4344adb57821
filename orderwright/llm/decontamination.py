"""Benchmark passages inside documents, by a prefix-filtered join on rare words.

A benchmark item is contained in a document where all words of one of its windows follow one
another. For a whole window to occur, its rarest word must occur, so that one word is the
window's prefix: the only one joined on. Words are ordered by how often the corpus has them.
Each place of a prefix word proposes windows; a window must fit into the document at that
offset, and then all its words are compared.

The index of windows goes to every task, so it is built in blocks of bounded size. A larger
benchmark takes more blocks, each one more pass over the documents, with the same result.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from orderwright.llm.tables import read_documents, row_of, texts_of, unpacked
from orderwright.llm.words import ALPHANUMERIC, LOWER, slices, span_hashes, word_spans

#: Characters of benchmark text in one block; its index takes about 20 times as many bytes.
BLOCK_CHARS = 2_000_000

_FOUND = ["n_words", "n_hit", "hits", "items"]


def _words(texts: pa.Array):
    """Per slice: its first row, all word hashes, and where each text's words begin."""
    for row, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
        yield row, span_hashes(data, starts, ends), first


@dataclass
class Windows:
    """Distinct windows, sorted by prefix word; ``words`` is filled up with zeros."""

    words: np.ndarray
    lengths: np.ndarray
    prefix: np.ndarray
    offset: np.ndarray
    items: list[list[str]]


def _windows(items: list[tuple[str, str]], size: int) -> dict[tuple[int, ...], set[str]]:
    found: dict[tuple[int, ...], set[str]] = {}
    names = [name for name, _ in items]
    for row, words, first in _words(pa.array([text for _, text in items], pa.string())):
        for i in range(len(first) - 1):
            own = words[first[i] : first[i + 1]].tolist()
            length = min(size, len(own))
            for k in range(len(own) - length + 1 if own else 0):
                found.setdefault(tuple(own[k : k + length]), set()).add(names[row + i])
    return found


def _count(vocabulary: np.ndarray):
    def run(batches):
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, words, _ in _words(batch["text"]):
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                counts += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])

    return run


def _index(docs: DataFrame, found: dict[tuple[int, ...], set[str]], size: int) -> Windows:
    """Orders words by their count over all documents and gives each window its prefix."""
    lengths = np.array([len(w) for w in found])
    words = np.zeros((len(found), size), np.uint64)
    for row, window in zip(words, found):
        row[: len(window)] = window
    vocabulary = np.unique(np.concatenate([row[:n] for row, n in zip(words, lengths)]))
    counts = np.zeros(len(vocabulary), np.int64)
    totals = docs.select("text").mapInArrow(_count(vocabulary), "word long, n long").groupBy("word").agg(F.sum("n"))
    for word, n in totals.collect():  # one row per benchmark word of the block
        counts[word] = n
    rarity = counts[np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)]
    rarity[np.arange(size)[None, :] >= lengths[:, None]] = np.iinfo(np.int64).max
    offset = rarity.argmin(1)
    prefix = words[np.arange(len(words)), offset]
    order = np.argsort(prefix, kind="stable")
    names = [sorted(x) for x in found.values()]
    return Windows(words[order], lengths[order], prefix[order], offset[order], [names[i] for i in order])


def occurrences(index: Windows, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, window) of every window that occurs within one text; ``first`` says where
    each text's words begin."""
    low = np.searchsorted(index.prefix, words, "left")
    low[low == len(index.prefix)] = 0
    place = np.flatnonzero(index.prefix[low] == words)
    low = low[place]
    n = np.searchsorted(index.prefix, words[place], "right") - low
    window = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    place = np.repeat(place, n)
    start = place - index.offset[window]
    text = np.searchsorted(first, place, "right") - 1
    fits = (start >= first[text]) & (start + index.lengths[window] <= first[text + 1])
    start, window = start[fits], window[fits]
    for k in range(index.words.shape[1]):
        same = index.lengths[window] <= k
        same |= words[np.minimum(start + k, len(words) - 1)] == index.words[window, k]
        start, window = start[same], window[same]
    return start, window


def _search(index: Windows):
    def run(batches):
        for batch in batches:
            before = batch.select(["hits", "items"]).to_pylist()
            n_words, n_hit, hits, items = [], [], [], []
            for row, words, first in _words(batch["text"]):
                start, window = occurrences(index, words, first) if len(words) else (np.empty(0, np.int64),) * 2
                edges = np.bincount(start, minlength=len(words) + 1)
                edges = edges - np.bincount(start + index.lengths[window], minlength=len(words) + 1)
                hit = np.cumsum(edges)[:-1] > 0
                text = np.searchsorted(first, start, "right") - 1
                names: dict[int, set[str]] = {}
                for t, w in set(zip(text.tolist(), window.tolist())):
                    names.setdefault(t, set()).update(index.items[w])
                for i in range(len(first) - 1):
                    own, old = hit[first[i] : first[i + 1]], before[row + i]
                    if old["hits"]:
                        own = own | np.unpackbits(np.frombuffer(zlib.decompress(old["hits"]), np.uint8))[: len(own)].astype(bool)
                    n_words.append(len(own))
                    n_hit.append(int(own.sum()))
                    hits.append(zlib.compress(np.packbits(own).tobytes(), 1) if n_hit[-1] else None)
                    items.append(sorted({*(old["items"] or []), *names.get(i, ())}))
            added = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))]
            others = [n for n in batch.schema.names if n not in _FOUND]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in others), *added], [*others, *_FOUND])

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, text, n_words, n_hit, hits and items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    A window is ``window`` words of an item in a row, or all words of a shorter item. ``hits``
    marks the document's words inside any occurrence, one bit each, most significant first,
    compressed with zlib, and is null without any. ``items`` are the sorted ids of the items
    that occur. Items that share an id count as one, items without an id are left out, and
    a null, empty or wordless text neither hits nor is hit.
    """
    return _search_all(texts_of(docs), benchmark, window)


def _search_all(texts: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``texts``, which has a column ``text`` and one other, with what was found in each row."""
    found = texts.selectExpr("*", "0L as n_words", "0L as n_hit", "cast(null as binary) as hits", "cast(array() as array<string>) as items")
    schema = StructType([*texts.schema]).add("n_words", "long").add("n_hit", "long").add("hits", "binary").add("items", ArrayType(StringType()))
    items = benchmark.selectExpr("cast(item_id as string) as item_id", "cast(text as string) as text").where("item_id is not null and text is not null")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).collect()
        if windows := _windows([tuple(r) for r in rows], window):
            found = found.mapInArrow(_search(_index(texts, windows, window)), schema)
        elif block == 0:
            found = found.mapInArrow(_search(_EMPTY), schema)
    return found


_EMPTY = Windows(np.zeros((1, 1), np.uint64), np.ones(1, np.int64), np.zeros(1, np.uint64), np.zeros(1, np.int64), [[]])


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage of any item."""
    rows = docs.select(row_of(docs), F.col("text").cast("string").alias("text"))
    return unpacked(_search_all(rows, benchmark, window).where("n_hit = 0"), docs)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in ten-word passages of the benchmark, and a digest
    of the items they come from."""
    found = find_benchmark_passages(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(items) as long) as n_items",
        "sha2(array_join(items, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )
