"""Token ids of whole texts, encoding each distinct piece of text only once per worker.

Both kinds of tokenizer used here split a text at white space before they look up tokens,
and no token crosses from a word into the white space after it. So a text's ids are those
of its units in a row, a unit being white space with the word after it. Words repeat, so a
worker keeps the ids of the units it has seen, by 64-bit hash.

The name of a special token in a text, such as ``<|endoftext|>``, becomes that token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderwright.llm.words import slices, span_hashes

#: Distinct units that a worker remembers before it starts anew; about 40 MB.
REMEMBERED = 1_000_000

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0D])
_PRINTABLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
#: First bytes of two-byte characters, of which none but those after 0xC2 are white space.
_TWO_BYTE = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin: at each text's start and at ASCII white space after a character
    that is surely no white space. Units tile the data."""
    begins = np.zeros(len(data) + 1, bool)
    before = _PRINTABLE[data[:-1]]
    before[1:] |= (data[1:-1] >= 0x80) & _TWO_BYTE[data[:-2]]
    begins[1 : len(data)] = _SPACE[data[1:]] & before
    begins[offsets] = True
    return np.flatnonzero(begins[: len(data)])


class Encoder:
    """Encodes Arrow batches of texts with one tokenizer, given as the text of its file."""

    def __init__(self, definition: str, spaces_matter: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.spaces_matter = spaces_matter
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the units seen, and the number of each unit.
        self.known, self.number = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null is an empty text."""
        for _, data, offsets in slices(texts):
            ids, ends = self._slice(data, offsets) if len(data) else (self.ids[:0], np.zeros(len(offsets), np.int64))
            for i in range(len(offsets) - 1):
                yield ids[ends[i] : ends[i + 1]]

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = unit_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        text_units = np.searchsorted(starts, offsets)
        if not self.spaces_matter:
            words = np.append(np.flatnonzero(~_SPACE[data]), len(data))
            starts = np.minimum(words[np.searchsorted(words, starts)], ends)
        distinct, sample, unit = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        place = np.append(self.number, 0)[at]
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            whole = data.tobytes()
            units = [whole[starts[i] : ends[i]].decode("utf-8", "replace") for i in sample[new]]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
            place[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known, self.number = np.insert(self.known, at[new], distinct[new]), np.insert(self.number, at[new], place[new])
            self.first = np.append(self.first, self.first[-1] + np.cumsum([len(x) for x in found]))
            self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), np.uint32))
        place = place[unit]
        counts = self.first[place + 1] - self.first[place]
        total = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.first[place] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[text_units]


@lru_cache(maxsize=2)
def encoder(definition: str, spaces_matter: bool) -> Encoder:
    """The worker's encoder for a tokenizer; tasks of one worker share it."""
    return Encoder(definition, spaces_matter)


def vocabulary_size(definition: str) -> int:
    """One more than a tokenizer's largest id."""
    return max(Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values(), default=-1) + 1


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's file in ``folder`` (default: TOKENIZER_DIR), read once
    where the job starts, so executors need no such file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
