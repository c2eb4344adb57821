"""Best-fit packing of documents into fixed-length training sequences, planned on counts.

Documents become pieces of at most one sequence length. How pieces fit together depends on
their lengths alone, so best-fit decreasing runs over the histogram of lengths: it places
all pieces of a length at once into alike sequences. The plan's size depends on the sequence
length, not on the number of documents. Each piece then takes the planned slot of its rank
among the pieces of its length.

Ranks are counted within (length, group), a group being a hash of the doc_id, so a length
that very many pieces share, such as the full one, is ranked by many tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.tables import read_documents, texts_of, written
from orderwright.llm.token_ids import encoder, tokenizer_definition, vocabulary_size

GROUPS = 128
#: Ids of a vocabulary this small are stored and shuffled in 16 bits, less this half of it.
SMALL_VOCABULARY, HALF = 2**16, 2**15
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(definition: str, end_id: int, capacity: int, ids_type: str | None):
    narrow = ids_type == "smallint"

    def run(batches):
        encode = encoder(definition, False).encode
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part), part if ids_type else None))
            columns = list(zip(*rows)) or [()] * 6
            arrays = [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if ids_type:
                stored = [(x.astype(np.int32) - HALF).astype(np.int16) if narrow else x.astype(np.int32) for x in columns[5]]
                arrays.append(pa.array(stored, pa.list_(pa.int16() if narrow else pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over a histogram {length: pieces}.

    Rows (length, rank, sequence, per_sequence, offset), sorted: from ``rank`` on, pieces of
    the length go to sequences from ``sequence`` on, ``per_sequence`` to each, from ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of sequences
    slots, used = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = next((r for r in range(length, capacity) if room.get(r)), capacity)
            each = free // length
            wanted = -(-left // each)
            if free == capacity:
                first, n = used, wanted
                used += n
            else:
                first, n = room[free].pop()
                if n > wanted:
                    room[free].append((first + wanted, n - wanted))
                    n = wanted
            slots.append((length, rank, first, each, capacity - free))
            placed = min(left, n * each)
            full, rest = divmod(placed, each)
            if full and free > each * length:
                room[free - each * length].append((first, full))
            if rest:
                room[free - rest * length].append((first + full, 1))
            rank, left = rank + placed, left - placed
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def _place(slots: np.ndarray, before: dict[tuple[int, int], int]):
    """Adds the planned sequence and offset, given pieces' ranks within (length, group)."""
    keys = slots[:, 0] * 2**48 + slots[:, 1]

    def run(batches):
        for batch in batches:
            length, group, rank = (batch[c].to_numpy().astype(np.int64) for c in ("length", "group", "rank"))
            rank = rank - 1 + np.fromiter(map(before.__getitem__, zip(length.tolist(), group.tolist())), np.int64, len(rank))
            slot = slots[np.searchsorted(keys, length * 2**48 + rank, "right") - 1]
            nth = rank - slot[:, 1]
            added = [pa.array(slot[:, 2] + nth // slot[:, 3]), pa.array(slot[:, 4] + nth % slot[:, 3] * length)]
            names = [n for n in batch.schema.names if n not in ("group", "rank")]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *added], [*names, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Every text is encoded and gets ``end_id``; only documents over ``capacity`` tokens are
    cut. A null or empty text is ``end_id`` alone. ``start`` counts the document's ids before
    the piece, ``ids_crc32`` is over little-endian unsigned 32-bit ids, and ``offset`` is the
    place in the sequence, without gaps. Rows that share a doc_id, or have none, are packed
    like any others. ``with_ids`` adds the piece's ids.
    """
    ids_type = _ids_type(definition, end_id) if with_ids else None
    placed = _placed(docs, definition, end_id, capacity, ids_type)
    return placed.withColumn("ids", _whole_ids("ids", ids_type)) if with_ids else placed


def _ids_type(definition: str, end_id: int) -> str:
    return "smallint" if max(vocabulary_size(definition), end_id + 1) <= SMALL_VOCABULARY else "int"


def _whole_ids(ids: str, ids_type: str) -> Column:
    """The token ids themselves, from an array of them as stored."""
    return F.transform(ids, lambda i: i.cast("int") + HALF) if ids_type == "smallint" else F.col(ids)


def _placed(docs: DataFrame, definition: str, end_id: int, capacity: int, ids_type: str | None) -> DataFrame:
    schema = _PIECES + (f", ids array<{ids_type}>" if ids_type else "")
    pieces = written(texts_of(docs).mapInArrow(_cut(definition, end_id, capacity, ids_type), schema), "pieces")
    pieces = pieces.withColumn("group", F.expr(f"cast(pmod(xxhash64(doc_id, piece), {GROUPS}) as int)"))
    before: dict[tuple[int, int], int] = {}
    counts: dict[int, int] = defaultdict(int)
    # At most one row per length and group, however many pieces there are.
    for length, group, n in pieces.groupBy("length", "group").count().toPandas().itertuples(index=False, name=None):
        before[length, group] = counts[length]
        counts[length] += n
    ranked = pieces.withColumn("rank", F.expr("row_number() over (partition by length, group order by doc_id, piece, ids_crc32)"))
    return ranked.mapInArrow(_place(plan_slots(counts, capacity), before), f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, definition: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """The training sequences themselves: sequence_id, doc_ids in order, and all ids."""
    ids_type = _ids_type(definition, end_id)
    placed = _placed(docs, definition, end_id, capacity, ids_type)
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    joined = parts.selectExpr("sequence_id", "parts.doc_id as doc_ids", "flatten(parts.ids) as ids")
    return joined.withColumn("ids", _whole_ids("ids", ids_type))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as word-level BPE ids, packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer_definition("word_bpe_49k.json"))
