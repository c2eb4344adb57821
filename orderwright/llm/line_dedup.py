"""Lines repeated across documents, found in one sorted stream of line hashes.

Every line becomes a row (hash of its key, document, position). Rows are range-partitioned
by hash and document and sorted by hash, document and position, so all rows of a key stand
together. Each task streams its rows, holds a key's first occurrences back until enough
documents hold the key, and then reports them and all later ones as dropped. A very common
key may span several partitions. Only the runs at a partition's two ends can do so; the
rows held back there are settled afterwards by adding up the document counts of the pieces.

The result is one compressed bitmap per document, not text. Hashes have 64 bits.
"""

from __future__ import annotations

import zlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderwright.llm.tables import read_documents, row_of, texts_of, unpacked, written

#: ASCII white space, as escapes of a SQL string.
_SPACE = r"\t\n\u000B\u000C\r "
_KEY = f"translate(btrim(line, '{_SPACE}'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

#: Tells the texts of rows that share a doc_id apart.
_VERSION = "xxhash64(text)"


class _Run:
    """The rows held back of one key, and how many documents of it have passed."""

    def __init__(self, rows: dict[str, np.ndarray], documents: int):
        self.rows = rows
        self.documents = documents
        self.last_doc = rows["doc_id"][-1]

    def extend(self, rows: dict[str, np.ndarray], documents: int) -> None:
        self.documents += documents - int(rows["doc_id"][0] == self.last_doc)
        self.last_doc = rows["doc_id"][-1]
        self.rows = {c: np.append(a, rows[c]) for c, a in self.rows.items()}

    def release(self) -> dict[str, np.ndarray]:
        """All rows but the first, which are no longer held."""
        gone = {c: a[1:] for c, a in self.rows.items()}
        self.rows = {c: a[:1] for c, a in self.rows.items()}
        return gone


def _dropped(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    return _found(rows, np.zeros(len(rows["hash"]), np.int32), True)


def _undecided(run: _Run) -> pa.RecordBatch:
    """Held rows of a run at an end of the partition; the first carries its documents."""
    documents = np.zeros(len(run.rows["hash"]), np.int32)
    documents[0] = run.documents
    return _found(run.rows, documents, False)


def _found(rows: dict[str, np.ndarray], documents: np.ndarray, settled: bool) -> pa.RecordBatch:
    columns = {**rows, "documents": documents, "settled": np.full(len(documents), settled)}
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _stream_runs(min_documents: int, keep_first: bool):
    def run(batches):
        held: _Run | None = None
        first_run = True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {c: batch[c].to_numpy() for c in batch.schema.names}
            h, d = rows["hash"], rows["doc_id"]
            new_run = np.append(True, h[1:] != h[:-1])
            cuts = np.append(np.flatnonzero(new_run), len(h))
            documents = np.add.reduceat(new_run | np.append(True, d[1:] != d[:-1]), cuts[:-1], dtype=np.int64)
            part = lambda i: {c: a[cuts[i] : cuts[i + 1]] for c, a in rows.items()}
            begin, last = 0, len(cuts) - 2
            if held and h[0] == held.rows["hash"][0]:
                held.extend(part(0), documents[0])
                begin = 1
            if begin <= last:
                if held:
                    if first_run:
                        yield _undecided(held)
                    elif held.documents >= min_documents:
                        yield _dropped(held.release() if keep_first else held.rows)
                    first_run = False
                elif last > 0:  # the partition's first run begins and ends in this batch
                    yield _undecided(_Run(part(0), documents[0]))
                    begin, first_run = 1, False
                gone = np.repeat(documents >= min_documents, np.diff(cuts))
                gone[: cuts[begin]] = gone[cuts[last] :] = False
                if keep_first:
                    gone[cuts[:-1]] = False
                if gone.any():
                    yield _dropped({c: a[gone] for c, a in rows.items()})
                held = _Run(part(last), documents[last])
            if held.documents >= min_documents and len(held.rows["hash"]) > 1:
                yield _dropped(held.release())
        if held:
            yield _undecided(held)

    return run


def _bitmap(positions: pa.Array) -> bytes:
    dropped = positions.to_numpy()
    keep = np.ones(int(dropped.max()) // 8 * 8 + 8, np.uint8)  # whole bytes
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep, bitorder="little").tobytes(), 1)


def _bitmaps(batches):
    for batch in batches:
        maps = pa.array([_bitmap(p.values) for p in batch["dropped"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], maps], ["doc_id", "version", "keep_bitmap"])


def keep_bitmaps(docs: DataFrame, min_documents: int = 10, keep_first: bool = False, least_words: int = 1) -> DataFrame:
    """(doc_id, version, keep_bitmap) of the texts that lose a line.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased. Lines go if ``min_documents`` documents or more hold their key; empty keys
    never go, nor do lines under ``least_words`` words. With ``keep_first``, the line of the smallest doc_id, version and position
    stays. Bit i of the bitmap, least significant first, says whether line i stays; lines
    beyond its end stay. The bytes are compressed with zlib. Rows without a doc_id are left
    alone. Rows that share one count as one document, but each text, told apart by its hash
    ``version``, has its own bitmap.
    """
    lines = (
        texts_of(docs)
        .where("doc_id is not null")
        .selectExpr("doc_id", f"{_VERSION} as version", r"posexplode(split(text, '\n', -1)) as (position, line)")
        .selectExpr("doc_id", "version", "position", f"{_KEY} as key")
        .where("key <> ''" if least_words < 2 else rf"length(key) >= {2 * least_words - 1} and size(split(key, '[{_SPACE}]+')) >= {least_words}")
        .selectExpr("xxhash64(key) as hash", "doc_id", "version", "position")
    )
    found = written(
        lines.repartitionByRange("hash", "doc_id", "version")
        .sortWithinPartitions("hash", "doc_id", "version", "position")
        .mapInArrow(_stream_runs(min_documents, keep_first), "hash long, doc_id long, version long, position int, documents int, settled boolean"),
        "repeated-lines",
    )
    pieces = found.where("not settled")
    # A document's versions may lie in two pieces. Where no piece has enough documents by
    # itself, all its rows were held, so the distinct documents can be counted from them.
    totals = pieces.groupBy("hash").agg(
        F.max("documents").alias("most"), F.size(F.collect_set("doc_id")).alias("total"), F.min(F.struct("doc_id", "version", "position")).alias("first")
    )
    late = pieces.join(totals.where(f"greatest(most, total) >= {min_documents}"), "hash")
    if keep_first:
        late = late.where("struct(doc_id, version, position) <> first")
    return (
        found.where("settled")
        .select("doc_id", "version", "position")
        .unionByName(late.select("doc_id", "version", "position"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("position").alias("dropped"))
        .mapInArrow(_bitmaps, "doc_id long, version long, keep_bitmap binary")
    )


def _reduce(batches):
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, packed in zip(batch["text"].to_pylist(), batch["keep_bitmap"].to_pylist()):
            lines = kept = (text or "").split("\n")
            if packed:
                keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), bitorder="little")
                kept = [*compress(lines, keep), *lines[len(keep) :]]
            texts.append("\n".join(kept))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        columns = [batch["row"], pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["row", "text", "n_lines", "n_dropped"])


def reduced_texts(docs: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Per document its columns but the text, as ``row``, and the text of its kept lines,
    n_lines (before dropping) and n_dropped. A null or empty text is one empty line."""
    rows = docs.select(row_of(docs), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _reduced(rows, min_documents, keep_first)


def _reduced(rows: DataFrame, min_documents: int, keep_first: bool, least_words: int = 1) -> DataFrame:
    schema = StructType([rows.schema["row"]]).add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    bitmaps = keep_bitmaps(rows, min_documents, keep_first, least_words)
    return rows.withColumn("version", F.expr(_VERSION)).join(bitmaps, ["doc_id", "version"], "left").drop("doc_id", "version").mapInArrow(_reduce, schema)


def without_repeated_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = True, least_words: int = 1) -> DataFrame:
    """``docs`` with the text of each row reduced to its kept lines. Rows that had words and
    lost all of them to others go.

    Each row counts as a document, also if it shares its doc_id or has none. Only rows with
    both the same doc_id and the same text are one document, and keep the same lines.
    """
    rows = docs.select(row_of(docs), F.expr("xxhash64(doc_id, text) as doc_id"), F.col("text").cast("string").alias("text"))
    return unpacked(_reduced(rows, min_documents, keep_first, least_words).where("n_dropped = 0 or text rlike '[^\\\\s]'"), docs)


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document n_lines, n_dropped and the SHA-256 of its kept text, after dropping every
    line that ten documents or more hold."""
    return reduced_texts(read_documents(spark, folder)).selectExpr("row.doc_id as doc_id", "n_lines", "n_dropped", "sha2(text, 256) as kept_sha256")
