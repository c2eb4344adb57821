"""Small helpers the corpus operators share: reading texts and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.session import remove_folder, scratch_path

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (as a long) and ``text``, so no other column can clash."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def row_of(docs: DataFrame) -> Column:
    """All columns but the text as one struct ``row``, so no name can clash."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from ``row`` and ``text``."""
    return rows.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def fraction(*values: object) -> str:
    """SQL for a number from 0 up to 1 by the hash of ``values``, in steps of 1e-12.

    Fine steps keep a sample of rows small however many rows there are.
    """
    part = lambda *more: f"pmod(xxhash64({', '.join(map(str, (*values, *more)))}), 1000000)"
    return f"({part()} + {part(-1)} / 1e6) / 1e6"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored once in the shared scratch folder and read back.

    Later steps then start from files every executor can read, so a lost executor
    costs no more than the tasks it was running.
    """
    path = scratch_path(df.sparkSession, purpose)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_alone(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """What ``make`` returns, ``written``; the tables that ``make`` itself had written on the
    way are removed then, as nothing reads them any more."""
    made: list[str] = []
    token = _made.set(made)
    try:
        result = make()
    finally:
        _made.reset(token)
    stored = written(result, purpose)
    for path in made:
        remove_folder(stored.sparkSession, path)
    return stored
