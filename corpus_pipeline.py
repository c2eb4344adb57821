"""A text corpus made ready for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is stored as
Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.decontamination import without_benchmark_passages
from orderwright.llm.language_id import with_known_language
from orderwright.llm.line_dedup import without_repeated_lines
from orderwright.llm.near_duplicates import keep_one_of_each
from orderwright.llm.packing import packed_sequences
from orderwright.llm.tables import read_documents, written, written_alone
from orderwright.llm.token_ids import tokenizer_definition


#: Words from which a line is a passage, which one document is enough to hold.
PASSAGE = 50


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are in no language."""
    return with_known_language(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first of the lines that ten documents or more hold."""
    return _with_length(without_repeated_lines(docs))


def _with_length(reduced: DataFrame) -> DataFrame:
    return reduced.withColumn("n_chars", F.length("text").cast(reduced.schema["n_chars"].dataType)) if "n_chars" in reduced.columns else reduced


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, and the first of each passage that
    the documents left still share.

    Passages come second: a copy that had lost its passages would no longer resemble the
    original, and its other lines would stay.
    """
    unique = written_alone(lambda: keep_one_of_each(docs), "unique")
    return _with_length(without_repeated_lines(unique, min_documents=2, least_words=PASSAGE))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all that is left into training sequences of 2048 tokens."""
    return packed_sequences(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a corpus folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
