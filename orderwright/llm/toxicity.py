"""Toxicity scores learned from confirmed toxic documents and unlabelled ones.

Few toxic documents are confirmed, and the rest of the corpus holds both kinds. The classifier
minimises the non-negative positive-unlabelled risk: unlabelled documents count as clean, and
the loss that toxic ones among them cause, known from the confirmed ones and the share of toxic
documents, is taken off. Where that would make the risk of clean documents negative, the
model has begun to fit single documents, and the step goes the other way.

Features are the distinct words of a text and their first letters, hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.tables import fraction, read_documents, texts_of, written
from orderwright.llm.words import ALPHANUMERIC, LOWER, slices, span_hashes, word_spans

FEATURES = 1 << 20
#: A word's first bytes that are features of their own, as endings vary.
PREFIXES = (4, 5)
#: Most confirmed and most unlabelled documents that the classifier is fitted on.
SAMPLE = 10_000
#: Least evidence (likelihood-ratio statistic) that toxic documents hold a feature more often.
EVIDENCE = 14.0

_SAMPLED = ["toxic", "sampled", "features"]

HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


@dataclass
class Classifier:
    """Weights by feature; most are zero."""

    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice: its first row, its texts, and (text, feature) of all words and prefixes."""
    for row, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        found = [span_hashes(data, starts, ends)]
        owners = [owner]
        for n in PREFIXES:
            longer = ends - starts > n
            found.append(span_hashes(data, starts[longer], starts[longer] + n) + np.uint64(n))
            owners.append(owner[longer])
        yield row, len(first) - 1, np.concatenate(owners), (np.concatenate(found) >> np.uint64(20)).astype(np.int64) & (FEATURES - 1)


def _distinct_features(batches):
    for batch in batches:
        for row, n, owner, feature in features(batch["text"]):
            pairs = np.unique(owner * FEATURES + feature)
            cuts = np.searchsorted(pairs, np.arange(n + 1) * FEATURES).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array((pairs % FEATURES).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["toxic"].slice(row, n), batch["sampled"].slice(row, n), lists], _SAMPLED)


def _only(telling: np.ndarray):
    """Leaves out all features but the ``telling`` ones."""

    def run(batches):
        for batch in batches:
            feature = batch["features"].flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), batch["features"].value_lengths().to_numpy())
            kept = np.isin(feature, telling)
            ends = np.cumsum(np.bincount(owner[kept], minlength=batch.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(feature[kept]))
            yield pa.RecordBatch.from_arrays([batch["toxic"], batch["sampled"], lists], _SAMPLED)

    return run


def telling_features(sample: DataFrame, n_toxic: int, n_sampled: int) -> DataFrame:
    """The features that toxic documents hold more often than sampled ones, by clear evidence.

    Evidence is twice the log-likelihood gained by giving a feature its own share in either
    group instead of a common one.
    """
    counts = sample.select("toxic", "sampled", F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count_if("toxic").alias("t"), F.count_if("sampled").alias("s"))
    common = f"((t + s) / {n_toxic + n_sampled}D)"
    gain = lambda n, size: f"{n} * ln(greatest({n}, 1) / {size}D / {common}) + ({size} - {n}) * ln(greatest({size} - {n}, 1) / {size}D / (1 - {common}))"
    more_often = f"t * {n_sampled}L > s * {n_toxic}L"
    return counts.where(f"case when {more_often} then 2 * ({gain('t', n_toxic)} + {gain('s', n_sampled)}) > {EVIDENCE} else false end").select("feature")


def _all(docs: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *docs]).astype(np.int64)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> Classifier:
    """Minimises the non-negative risk of a logistic model by gradient steps.

    Each document is an array of distinct telling features. ``prior`` is the share of toxic
    documents among the unlabelled ones.
    """
    docs = [*toxic, *unlabelled]
    used, column = np.unique(_all(docs), return_inverse=True)
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    is_toxic = np.arange(len(docs)) < len(toxic)
    weights, bias = np.zeros(len(used) + 1), np.log(prior / (1 - prior))
    weights[-1] = bias
    mean, square, average = (np.zeros_like(weights) for _ in range(3))
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], len(docs)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)
        clean_risk = as_clean[~is_toxic].mean() - prior * as_clean[is_toxic].mean()
        if clean_risk >= 0:
            slope = np.where(is_toxic, -prior / len(toxic), chance / len(unlabelled))
        else:
            slope = np.where(is_toxic, prior * chance / len(toxic), -chance / len(unlabelled))
        gradient = np.append(np.bincount(column, slope[row], len(used)) + decay * weights[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        if step > steps // 2:  # steps back and forth around a risk of zero cancel out
            average += weights / (steps - steps // 2)
    full = np.zeros(FEATURES)
    full[used] = average[:-1]
    return Classifier(full, float(average[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fits a classifier on confirmed toxic documents and a sample of all documents.

    ``labels`` has doc_id and toxic (1 or 0); its share of toxic rows is the prior. Both
    samples are bounded by SAMPLE and picked by a hash of doc_id. Features are counted and
    chosen by Spark, so only the telling ones of each sampled document reach the driver.
    Without a toxic document, every score is the prior, or 0 without labels.
    """
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    prior = min(max(prior, 1e-6), 0.5)
    confirmed = labels.where("toxic = 1 and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    confirmed = confirmed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).withColumn("toxic", F.lit(True))
    share = min(1.0, SAMPLE / max(docs.count(), 1))
    sample = written(
        texts_of(docs)
        .join(F.broadcast(confirmed), "doc_id", "left")
        .selectExpr("coalesce(toxic, false) as toxic", f"{fraction('doc_id', 1)} < {share} as sampled", "text")
        .where("toxic or sampled")
        .mapInArrow(_distinct_features, "toxic boolean, sampled boolean, features array<int>"),
        "toxicity-sample",
    )
    n_toxic, n_sampled = sample.agg(F.count_if("toxic"), F.count_if("sampled")).first()
    if not n_toxic or not n_sampled:
        return Classifier(np.zeros(FEATURES), float(np.log(prior / (1 - prior))))
    telling = telling_features(sample, n_toxic, n_sampled).toPandas().feature.to_numpy(np.int32)
    told = sample.mapInArrow(_only(telling), sample.schema).toPandas()
    return fit(told.features[told.toxic].tolist(), told.features[told.sampled].tolist(), prior)


def _score(classifier: Classifier):
    used = np.flatnonzero(classifier.weights)
    weights = classifier.weights[used]
    bias = classifier.bias

    def run(batches):
        number = np.full(FEATURES, -1, np.int32)
        number[used] = np.arange(len(used))
        for batch in batches:
            margin = np.full(batch.num_rows, bias)
            for row, _, owner, feature in features(batch["text"]):
                column = number[feature]
                found = column >= 0
                pairs = np.unique(owner[found] * (len(used) + 1) + column[found])
                np.add.at(margin, row + pairs // (len(used) + 1), weights[pairs % (len(used) + 1)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """(doc_id, score) per document: the chance that its text is toxic. A null or empty
    text has the chance of a text without any telling word."""
    return texts_of(docs).mapInArrow(_score(classifier), "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; labels of held-out documents are never read."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    classifier = learn_toxicity(docs.where(f"not ({HELD_OUT})"), labels.where(f"not ({HELD_OUT})"))
    return score_toxicity(docs, classifier).selectExpr(
        "doc_id", f"{HELD_OUT} as held_out", "score", "cast(score >= 0.3 as int) as predicted"
    )
