"""Words and their 64-bit hashes for whole Arrow batches of texts.

A batch's UTF-8 bytes are worked on as one numpy array, so the cost per word is a few
vector operations. Word characters are given as a set of byte values; every byte of a
non-ASCII character is 0x80 or above, so such a set can hold all of them or none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_WHITE = [0x20, *range(0x09, 0x0E)]
_BYTES = np.arange(256)

#: Words are runs of anything but ASCII white space.
NON_SPACE = ~np.isin(_BYTES, _WHITE)
#: Words are runs of ASCII letters and digits and all non-ASCII characters.
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_MULTIPLIER = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(
    1, 2**63, 256, dtype=np.uint64
) * np.uint64(2) + np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values under which close inputs give unrelated outputs."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows with about SLICE_BYTES of text.

    Row ``first + i`` is ``bytes[offsets[i]:offsets[i + 1]]``. A null is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each text's words begin among them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes: a polynomial in an odd base, then mixed."""
    global _powers
    if len(_powers[0]) <= len(data):
        size = max(len(data) + 1, SLICE_BYTES + 1)
        base = np.full(size, _MULTIPLIER, np.uint64)
        back = np.full(size, pow(_MULTIPLIER, -1, 2**64), np.uint64)
        base[0] = back[0] = 1
        _powers = np.multiply.accumulate(base), np.multiply.accumulate(back)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[0][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def chain_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, in order; shorter input gives none."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(length):
        h = h * np.uint64(_MULTIPLIER) + words[k : k + n]
    return mix(h)
