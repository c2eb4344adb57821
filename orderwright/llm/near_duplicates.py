"""Near-duplicate documents by SetSketch registers, confirmed on whole shingle sets.

A document is the set of its distinct word shingles. Its sketch holds, for each of
``REGISTERS`` hash functions, the smallest hash value on an exponentially spaced scale;
sketches of parts merge by taking maxima, and two documents agree in a register about
as often as their sets overlap. Documents that agree in a whole band of registers are
candidates. The likelihood of all registers together, given both set sizes, drops the
hopeless candidates, and the rest are compared on their full sets.

Documents with equal sets are one class from the start, so copies cost nothing more.
Within a band bucket every class is compared with the bucket's smallest class and with
its neighbours in order of set size: a number of pairs linear in the bucket. Buckets that
still hold several components then have all members of different components compared
inside tasks, in blocks, which emit at most one link per document and component.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.tables import read_documents, row_of, texts_of, unpacked, written
from orderwright.llm.words import LOWER, NON_SPACE, chain_hashes, mix, slices, span_hashes, word_spans
from orderwright.operators.components import connected_components

REGISTERS, BAND = 80, 4
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
#: Members of a bucket that one task compares at once; larger buckets are split in blocks.
BLOCK = 2048
#: Slots of the filter that finds the candidates' texts: at most 16 MB when all are in use.
SLOTS = 1 << 20

_HASHES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes: lower-cased A-Z, words between white
    space, the whole sequence if it is shorter than a shingle, nothing without words."""
    for _, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, NON_SPACE)
        hashes = span_hashes(data, starts, ends)
        for i in range(len(offsets) - 1):
            words = hashes[first[i] : first[i + 1]]
            found = chain_hashes(words, min(shingle, len(words))) if len(words) else words
            found.sort()
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) > 1 else found


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set."""
    least = np.array([mix(hashes * h).min() for h in _HASHES])
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of each pair of sketches (rows), given set sizes."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    share = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = share(u - v * grid), share(v - u * grid)
    likelihood = more * np.log(up) + less * np.log(down)
    likelihood += (a.shape[1] - more - less) * np.log(np.clip(1 - up - down, 1e-9, 1))
    return grid[np.arange(len(grid)), likelihood.argmax(1)]


def _sketches(shingle: int):
    def run(batches):
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for found in shingle_sets(batch["text"], shingle):
                sizes.append(len(found))
                keys.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                sketches.append(registers(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return run


def _likely(least: float):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
                sizes = (batch[c].to_numpy().astype(float) for c in ("n_a", "n_b"))
                kept = pa.array(estimated_similarity(a, b, *sizes) >= least)
                yield batch.select(["a", "b"]).filter(kept)

    return run


def _similar(shingle: int, percent: int):
    def run(batches):
        for batch in batches:
            kept = []
            for a, b in zip(shingle_sets(batch["text_a"], shingle), shingle_sets(batch["text_b"], shingle)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def _links_within(shingle: int, percent: int):
    """Links between different components of one block of a bucket."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, part = group["doc_id"].to_numpy(), group["component"].to_numpy()
        sets = list(shingle_sets(group["text"], shingle))
        sizes = np.array([len(s) for s in sets])
        _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(shingles, kind="stable")
        holders = np.repeat(np.arange(len(sets)), sizes)[order]
        first = np.append(0, np.cumsum(np.bincount(shingles)))
        of = np.split(shingles, np.cumsum(sizes)[:-1])
        names, counts = np.unique(part, return_counts=True)
        left, right = [], []
        for i in np.flatnonzero(part != names[counts.argmax()]):
            common = np.bincount(np.concatenate([holders[first[s] : first[s + 1]] for s in of[i]]), minlength=len(sets))
            near = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (part != part[i]))
            near = near[np.unique(part[near], return_index=True)[1]]
            left += [ids[i]] * len(near)
            right += ids[near].tolist()
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return run


def find_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their common shingles are at least ``percent`` percent
    of all their shingles together. ``component_id`` is the smallest doc_id reachable
    over links, and ``kept`` marks the document of that id. A null, empty or blank text
    has no shingles, is linked with nothing and is kept. A repeated doc_id gives a row
    each time. A null doc_id counts as no document: its row has a null component and is kept.
    """
    texts = texts_of(docs)
    sketched = written(
        texts.mapInArrow(_sketches(shingle), "doc_id long, n_shingles long, set_key binary, sketch binary"), "sketches"
    )
    classes = written(
        sketched.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"), F.min("sketch").alias("sketch")),
        "classes",
    )
    bands = classes.select(
        "doc_id",
        "n",
        F.explode(F.expr(f"transform(sequence(0, {REGISTERS // BAND - 1}), i -> xxhash64(i, substring(sketch, i * {2 * BAND} + 1, {2 * BAND})))")).alias("bucket"),
    )
    buckets = bands.groupBy("bucket").agg(F.count("*").alias("members"), F.min(F.struct("n", "doc_id")).alias("least")).where("members > 1")
    members = written(
        bands.join(buckets, "bucket").withColumn("block", F.expr(f"pmod(xxhash64(doc_id), ceil(members / {BLOCK}))")), "buckets"
    )
    pairs = _linear_pairs(members, percent)
    needed = written(_texts_of_candidates(texts, members), "candidates")
    links = written(_confirmed(pairs, classes, needed, shingle, percent), "confirmed")
    parts = written(connected_components(links), "components")
    more = _links_between(members, parts, needed, shingle, percent)
    joined = connected_components(more)
    return _labelled(sketched, classes, parts, joined)


def _texts_of_candidates(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The texts of all members and perhaps some more, without shuffling any text.

    Documents are kept by a slot of their id's hash. There are at most SLOTS slots, so the
    list of those in use is always small enough to broadcast.
    """
    slot = F.expr(f"pmod(xxhash64(doc_id), {SLOTS})")
    used = members.select(slot.alias("slot")).distinct()
    return texts.withColumn("slot", slot).join(F.broadcast(used), "slot", "left_semi").drop("slot")


def _linear_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each member with its bucket's smallest one and with the next smaller of its block."""
    star = members.select(F.col("least.doc_id").alias("a"), F.col("least.n").alias("n_a"), F.col("doc_id").alias("b"), F.col("n").alias("n_b"))
    chain = members.selectExpr(
        "lag(doc_id) over (partition by bucket, block order by n, doc_id) as a",
        "lag(n) over (partition by bucket, block order by n, doc_id) as n_a",
        "doc_id as b",
        "n as n_b",
    )
    return (
        star.unionByName(chain)
        .where(f"a <> b and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    sketch = lambda side: classes.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
    text = lambda side: texts.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    share = percent / 100
    least = share - 5 * (share * (1 - share) / REGISTERS) ** 0.5
    likely = pairs.join(sketch("a"), "a").join(sketch("b"), "b").mapInArrow(_likely(least), "a long, b long")
    return written(likely, "likely").join(text("a"), "a").join(text("b"), "b").mapInArrow(_similar(shingle, percent), "a long, b long")


def _links_between(members: DataFrame, parts: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between components that share a bucket, as (component, component)."""
    parts = parts.withColumnRenamed("node", "doc_id")
    # Up to three members, the linear pairs were all there are.
    placed = members.where("members > 3").join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    blocks = placed.join(mixed, "bucket").withColumn(
        "other", F.explode(F.expr(f"sequence(0L, ceil(members / {BLOCK}) - 1)"))
    )
    blocks = blocks.select("bucket", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col"), "doc_id", "component")
    found = (
        blocks.join(texts.dropDuplicates(["doc_id"]), "doc_id")
        .groupBy("bucket", "row", "col")
        .applyInArrow(_links_within(shingle, percent), "a long, b long")
    )
    component = lambda side: parts.select(F.col("doc_id").alias(side), F.col("component").alias(f"of_{side}"))
    return (
        written(found.distinct(), "bridges")
        .join(component("a"), "a", "left")
        .join(component("b"), "b", "left")
        .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    )


def _labelled(sketched: DataFrame, classes: DataFrame, parts: DataFrame, joined: DataFrame) -> DataFrame:
    final = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    labels = (
        classes.select("set_key", F.col("doc_id").alias("node"))
        .join(parts, "node", "left")
        .select("set_key", F.coalesce("component", "node").alias("component"))
        .join(final, "component", "left")
        .select("set_key", F.coalesce("joined", "component").alias("component_id"))
    )
    return (
        sketched.drop("sketch")
        .join(labels, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.expr("doc_id is null or doc_id = component_id"))
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one of the smallest doc_id.

    Rows are compared one by one, also those that share a doc_id or have none.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("key"), row_of(docs), F.col("text").cast("string").alias("text"))
    rows = written(rows, "rows")  # keys must not change from one read to the next
    found = find_near_duplicates(rows.selectExpr("key as doc_id", "text"), shingle, percent)
    ids = rows.selectExpr("key", "row.doc_id as doc_id")
    placed = written(found.selectExpr("doc_id as key", "component_id").join(ids, "key"), "placed")
    first = placed.groupBy("component_id").agg(F.expr("min(struct(doc_id is null, doc_id, key)).key").alias("key"))
    gone = placed.select("key").join(first, "key", "left_anti")
    return unpacked(rows.join(gone, "key", "left_anti"), docs)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate component, on four-word shingles."""
    return find_near_duplicates(read_documents(spark, folder), shingle=4)
