"""Language identification with n-gram filters that answer for all languages at once.

Every language has a Bloom filter of the n-grams that are usual in it. The filters are
stored bit-sliced: a place holds one bit per language, so the places of an n-gram, combined by
AND, give the set of languages that contain it. A text's n-grams are counted per language, the
count expected from false positives is taken off, and the largest share decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.tables import fraction, read_documents
from orderwright.llm.words import ALPHANUMERIC, LOWER, slices

N = 4
PLACES = 1 << 20
HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B))
#: An n-gram is usual in a language if it makes up this share of its n-grams.
USUAL = 2e-5
#: Documents per language, on average, that filters are learned from.
SAMPLE = 5000
#: N-grams a text must have for a low score to count against it.
ENOUGH = 20

_DIGITS = (np.arange(256) >= 0x30) & (np.arange(256) <= 0x39)
#: Lower-cases A-Z and turns all other ASCII characters but letters into spaces.
_LETTERS = np.where(ALPHANUMERIC & ~_DIGITS, LOWER, 0x20).astype(np.uint8)

HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: np.ndarray
    false_positive: np.ndarray


def ngrams(texts: pa.Array):
    """Per slice: its first row, the n-grams of N bytes as integers, and where each text's
    begin. N-grams with two spaces in a row are left out."""
    for row, data, offsets in slices(texts):
        padded = np.concatenate([_LETTERS[data], np.full(N, 0x20, np.uint8)])
        grams = np.zeros(len(data), np.uint32)
        for k in range(N):
            grams |= padded[k : k + len(data)].astype(np.uint32) << np.uint32(8 * k)
        space = padded == 0x20
        double = space[:-1] & space[1:]
        good = ~(double[: len(data)] | double[1 : len(data) + 1] | double[2 : len(data) + 2])
        for k in range(1, N):  # those that reach into the next text
            good[np.maximum(offsets[1:] - k, offsets[:-1])[offsets[1:] > offsets[:-1]]] = False
        yield row, grams[good], np.append(0, np.cumsum(good))[offsets]


def places(grams: np.ndarray) -> list[np.ndarray]:
    return [(((grams ^ (grams >> np.uint32(15))) * h) >> np.uint32(12)).astype(np.int64) & (PLACES - 1) for h in HASHES]


def _count(batches):
    for batch in batches:
        names = np.array(batch["lang"].to_pylist(), object)
        for row, grams, first in ngrams(batch["text"]):
            owner = np.repeat(names[row : row + len(first) - 1], np.diff(first))
            for name in set(owner.tolist()):
                found, n = np.unique(grams[owner == name], return_counts=True)
                columns = [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def learn_filters(labelled: DataFrame, least_count: int = 1) -> LanguageFilters:
    """Filters from rows (doc_id, text, lang); rows with a null in any of them are left out,
    and so are n-grams found less than ``least_count`` times in a language.

    Languages with more than SAMPLE documents are sampled down to about that many by a hash
    of doc_id. At most 64 languages can be told apart.
    """
    labelled = labelled.where("doc_id is not null and text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().limit(65).collect()}
    if len(sizes) > 64:
        raise ValueError("more than 64 languages")
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        return LanguageFilters([], np.zeros(PLACES, np.uint8), np.zeros(0))
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, SAMPLE / sizes[name]))))
    sample = labelled.where(F.expr(fraction("doc_id")) < share[F.col("lang")])
    counts = sample.select("text", "lang").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = F.expr("sum(n) over (partition by lang)")
    # At most 1 / USUAL n-grams of a language are usual.
    usual = counts.withColumn("total", totals).where(f"n >= {USUAL} * total and n >= {least_count}").select("lang", "gram").toPandas()
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= len(languages))
    masks = np.zeros(PLACES, kind)
    false_positive = []
    for i, name in enumerate(languages):
        bit = np.zeros(PLACES, bool)
        for at in places(usual.gram[usual.lang == name].to_numpy(np.int64).astype(np.uint32)):
            bit[at] = True
        masks[bit] |= kind(1 << i)
        false_positive.append(bit.mean() ** len(HASHES))
    return LanguageFilters(languages, masks, np.array(false_positive))


def _best(filters: LanguageFilters, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text, the language with the largest share of its n-grams, that share, and how
    many n-grams the text has."""
    best, score, size = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for row, grams, first in ngrams(texts):
        masks = np.bitwise_and.reduce([filters.masks[at] for at in places(grams)])
        n = np.maximum(np.diff(first), 1)
        shares = []
        for i, chance in enumerate(filters.false_positive):
            held = np.append(0, np.cumsum(masks >> masks.dtype.type(i) & masks.dtype.type(1), dtype=np.int64))
            shares.append((np.diff(held[first]) / n - chance) / (1 - chance))
        best[row : row + len(n)] = np.argmax(shares, 0)
        score[row : row + len(n)] = np.clip(np.max(shares, 0), 0, 1)
        size[row : row + len(n)] = np.diff(first)
    return best, score, size


def _predict(filters: LanguageFilters):
    def run(batches):
        names = np.array(filters.languages, object)
        for batch in batches:
            best, score, _ = _best(filters, batch["text"])
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False).astype(bool)
            lang = pa.array(np.where(has_letter, names[best], "und").tolist(), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lang, pa.array(np.where(has_letter, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, lang_pred, score) per document.

    ``score`` is the share of the text's n-grams that the language has. A text that is null
    or has no letter is ``und`` with score 0, as is every text if no language was learned. A
    text without any known n-gram gets the most frequent language with score 0.
    """
    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text", r"coalesce(text rlike '\\p{L}', false) as has_letter")
    if not filters.languages:
        return rows.selectExpr("doc_id", "'und' as lang_pred", "0D as score")
    return rows.mapInArrow(_predict(filters), "doc_id long, lang_pred string, score double")


def _in_a_language(learned: list[LanguageFilters], least: float):
    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), bool)
        for filters in learned:
            _, score, size = _best(filters, texts)
            found |= (score >= least) | (size < ENOUGH)
        return pa.array(found)

    return known


def with_known_language(docs: DataFrame, least: float = 0.2) -> DataFrame:
    """``docs`` without texts of no language: those without letters, and those of which less
    than ``least`` of the n-grams are usual in any language of ``docs``.

    Texts without a label are one more language, so that languages nobody labelled stay.
    Of these, only repeated n-grams count, or each odd text would vouch for itself.
    Texts under ENOUGH n-grams are too short to judge and stay if they have a letter, as
    do all texts if nothing could be learned. Every row is judged by itself.
    """
    unlabelled = docs.where("lang is null").select("doc_id", "text", F.lit("unlabelled").alias("lang"))
    learned = [f for f in (learn_filters(docs), learn_filters(unlabelled, least_count=5)) if f.languages]
    lettered = docs.where(r"text rlike '\\p{L}'")
    return lettered.where(_in_a_language(learned, least)(F.col("text").cast("string"))) if learned else lettered


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the three quarters that are not held out."""
    docs = read_documents(spark, folder)
    filters = learn_filters(docs.where(f"not ({HELD_OUT})"))
    return identify_languages(docs, filters).selectExpr("doc_id", f"{HELD_OUT} as held_out", "lang_pred", "score")
