"""Spelling variants: words one letter apart, found by rotating them.

With an end mark, ``word$`` can be turned until any letter comes last: ``rd$wo`` for the ``o``.
Sorted, the rotations of all words that differ in their last letter only stand together, under
the same prefix. So do the rotations of the word without that letter, which are the prefix itself.
Replaced, inserted and missing letters are thus all found by one sort, and a group is never
larger than the alphabet, however many words there are.

A rare variant of a much more frequent word is most likely a misspelling of it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.tables import read_documents, texts_of, written

LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
#: How many times as frequent a word must be to count as the proper form of its variant.
DOMINANCE = 10
#: Distinct words that a task counts before it passes them on.
_HELD = 200_000


def misspelt(word: str, seed: int) -> str:
    """``word`` without one letter, for one in 31 seeds; otherwise as it is."""
    at = seed % len(word)
    return word[:at] + word[at + 1 :] if seed % 31 == 0 else word


def _count_words(batches):
    """(word, n) over a task's texts, each word changed as its document's seed says."""
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
    counts: Counter[str] = Counter()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for rows in batches:
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            start = zlib.crc32(f"{doc_id.as_py() if doc_id.is_valid else ''}:".encode())
            lowered = (text.as_py() or "").encode().lower().decode()  # bytes lower A-Z only
            for word, n in Counter(m[0] for m in runs.finditer(lowered)).items():
                counts[misspelt(word, zlib.crc32(word.encode(), start))] += n
            if len(counts) > _HELD:
                yield batch()
                counts.clear()
    yield batch()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of all words with enough letters and occurrences.

    A word is a run of A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased. Typing errors are
    simulated: in one of 31 pairs of document and word, the word lacks a letter throughout. A null
    text has no words, and a null doc_id counts as an empty one."""
    counted = texts_of(docs).mapInArrow(_count_words, "word string, n long")
    total = counted.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
    return total.where(F.col("n") >= LEAST_OCCURRENCES)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of each word that has others one inserted, deleted or replaced letter
    away: their number, and the most frequent of them, (n, word), ties to the first in order.

    ``words`` are distinct (word, n). A letter may be missing at several places of a run of equal
    ones with the same result; ``first`` marks the place that counts."""
    skipped = """transform(sequence(1, length(word)), i -> struct(
        concat(substring(word, i + 1), '$', substring(word, 1, i - 1)) as prefix,
        false as whole, i = 1 or substring(word, i, 1) <> substring(word, i - 1, 1) as first))"""
    whole = "transform(sequence(0, length(word)), i -> struct(concat(substring(word, i + 1), '$', substring(word, 1, i)) as prefix, true as whole, true as first))"
    rotations = words.selectExpr("word", "n", f"explode(concat({skipped}, {whole})) as r")
    groups = rotations.groupBy("r.prefix").agg(F.collect_list(F.struct((-F.col("n")).alias("rarity"), "word", "r.whole", "r.first")).alias("members"))
    near = "filter(members, o -> o.word <> m.word and (m.whole = o.whole or m.first and o.first))"
    found = groups.where("size(members) > 1").selectExpr(
        f"explode(transform(members, m -> struct(m.word, transform({near}, o -> struct(o.rarity, o.word)) as near))) as x"
    )
    return (
        found.where("size(x.near) > 0")
        .groupBy("x.word")
        .agg(F.sum(F.size("x.near")).alias("n_near"), F.min(F.array_min("x.near")).alias("best"))
        .selectExpr("word", "n_near", "struct(-best.rarity as n, best.word as word) as best")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form) rows: the last form on the way from each word.

    Forms become more frequent at each step, so there are no circles, and few steps. Each pass
    doubles the distance that is bridged."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Per word: form, root, n, n_near and form_n.

    ``form`` is the most frequent near word if it is DOMINANCE times as frequent, ``root`` the end
    of the chain of forms, or the word itself."""
    words = written(count_words(docs), "words")
    near = words.join(near_words(words), "word", "left")
    dominant = F.col("best.n") >= DOMINANCE * F.col("n")
    judged = written(
        near.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(dominant, F.col("best.word")).alias("form"), F.when(dominant, F.col("best.n")).alias("form_n"),
        ),
        "variants",
    )
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of a corpus with their near words and the forms they stand for."""
    return spelling_variants(read_documents(spark, folder))
