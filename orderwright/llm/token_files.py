"""Token files that give any token of a corpus without decoding the ones around it.

The format is directly addressable codes. An id is cut into bytes, lowest first. Level 0
holds the first byte of every id, level 1 the second byte of those that have one, and so on.
At each level a bitmap says which ids go on, and a rank directory holds the number of set
bits before every block of RANK_BITS bits. The place of an id's next byte is the rank of its
bit, so one id takes a lookup per level, and a run of ids is a run of bytes at each level.

A corpus is a Parquet table of shards, in order of doc_id: Parquet carries the bytes,
uncompressed, to any store that Spark writes, and commits only whole tasks. A shard has
its documents' ids and first tokens, its levels, and the number of tokens before it in its
part; a part is what one task wrote.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwright.llm.tables import read_documents, texts_of
from orderwright.llm.token_ids import encoder, tokenizer_definition
from orderwright.session import scratch_path

#: A shard is closed when it has this many tokens; a document is never split.
SHARD_TOKENS = 1 << 17
RANK_BITS = 512
_ROW_GROUP = 32 << 20

_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SHARD = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("levels", pa.list_(_LEVEL)),
    ]
)
_SHARD_SQL = (
    "part int, before long, n_tokens long, doc_ids array<long>, starts array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a run of ids; the last one has no bitmap, as no id goes on."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        level = {"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": b"", "ranks": b""}
        levels.append(level)
        if not more.any():
            return levels
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.int64)
        level["more"] = np.packbits(more, bitorder="little").tobytes()
        level["ranks"] = np.append(0, np.cumsum(blocks)).astype("<u4").tobytes()
        rest = rest[more] >> 8


class Shard:
    """Random access to the ids of one shard."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = [(np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["more"], np.uint8), np.frombuffer(x["ranks"], "<u4")) for x in levels]

    @staticmethod
    def _rank(more: np.ndarray, ranks: np.ndarray, at: int) -> int:
        """Set bits before bit ``at``."""
        block = at // RANK_BITS
        bits = np.unpackbits(more[block * RANK_BITS // 8 : (at + 7) // 8], bitorder="little")
        return int(ranks[block]) + int(bits[: at - block * RANK_BITS].sum())

    def token(self, at: int) -> int:
        """The id at place ``at``."""
        value = shift = 0
        for chunks, more, ranks in self.levels:
            value |= int(chunks[at]) << shift
            if not len(more) or not more[at // 8] >> (at % 8) & 1:
                break
            at, shift = self._rank(more, ranks, at), shift + 8
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        ids = np.zeros(end - start, np.uint32)
        places = np.arange(end - start)
        for k, (chunks, more, ranks) in enumerate(self.levels):
            ids[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * k)
            if not len(more) or start == end:
                break
            bits = np.unpackbits(more[start // 8 : (end + 7) // 8], bitorder="little")[start % 8 :][: end - start]
            places = places[bits.astype(bool)]
            start = self._rank(more, ranks, start)
            end = start + len(places)
        return ids


def _write_shards(definition: str, end_id: int):
    def run(batches):
        encode = encoder(definition, True).encode
        part, before = TaskContext.get().partitionId(), 0
        docs: list[int] = []
        ids: list[np.ndarray] = []
        size = 0

        def shard() -> pa.RecordBatch:
            starts = np.append(0, np.cumsum([len(x) for x in ids]))[:-1]
            row = {"part": part, "before": before, "n_tokens": size, "doc_ids": docs, "starts": starts.tolist(), "levels": encode_levels(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], _SHARD)

        for batch in batches:
            for doc, found in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                docs.append(doc)
                ids.append(np.append(found, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= SHARD_TOKENS:
                    yield shard()
                    before, docs, ids, size = before + size, [], [], 0
        if docs:
            yield shard()

    return run


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encodes every text, adds ``end_id`` to each and writes the shards to ``path``.

    Documents are stored in ascending doc_id order, those without one first. A null or
    empty text is ``end_id`` alone. Rows that share a doc_id are stored one after another.
    """
    (
        texts_of(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_write_shards(definition, end_id), _SHARD_SQL)
        .write.option("compression", "none")
        .option("parquet.block.size", _ROW_GROUP)
        .parquet(path)
    )


def _documents(shard: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    codes = Shard(shard["levels"])
    ends = [*shard["starts"][1:], shard["n_tokens"]]
    for doc, start, end in zip(shard["doc_ids"], shard["starts"], ends):
        yield doc, shard["before"] + start, codes.tokens(start, end)


def _digests(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            shard = batch.slice(i, 1).to_pylist()[0]
            rows = [(doc, shard["base"] + start, len(ids), zlib.crc32(ids.astype("<u4"))) for doc, start, ids in _documents(shard)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a corpus with ``base``, the number of tokens in all earlier parts."""
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per writing task
    bases = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return shards.join(F.broadcast(bases), "part")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, read from token files: the place
    of its first id in the corpus, its number of ids, and the CRC-32 of them all as
    little-endian unsigned 32-bit integers."""
    return read_shards(spark, path).mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as byte-level BPE ids with end id 2 and returns their digests."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, folder), path, tokenizer_definition("byte_bpe_50k.json"), end_id=2)
    return token_digests(spark, path)
