"""Words of many texts at once, read from the UTF-8 bytes of an Arrow column.

Which bytes belong to words is a table of 256 entries, so a whole batch of texts is split and
hashed by a few array operations instead of a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from greenledger.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
BATCH_BYTES = 2 << 20


def word_bytes(digits: bool) -> np.ndarray:
    """For each byte its lower-cased form inside a word, or 0 where it parts words.

    Words hold ASCII letters, every character beyond ASCII and, if wanted, ASCII digits.
    """
    table = np.zeros(256, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    if digits:
        table[0x30:0x3A] = np.arange(0x30, 0x3A)
    return table


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(size, _STEP)), np.cumprod(np.full(size, _BACK))


class Words(NamedTuple):
    """The words of some texts in order."""

    data: np.ndarray    # all bytes, lower-cased inside words and 0 between them
    starts: np.ndarray  # of each word in the bytes
    ends: np.ndarray
    hashes: np.ndarray  # of each word, never 0
    bounds: np.ndarray  # text k has the words from bounds[k] to bounds[k + 1]

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def word(self, k: int) -> str:
        return self.data[self.starts[k]:self.ends[k]].tobytes().decode("utf-8", "replace")


def words_of_texts(texts: pa.Array, table: np.ndarray) -> Words:
    """Split and hash all words of a string array; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, places, raw = texts.buffers()
    cuts = np.frombuffer(places, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    data, cuts = table[raw[cuts[0]:cuts[-1]]], cuts - cuts[0]
    # A word starts after a gap or where a text starts, and ends likewise.
    inside = data > 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    joints = cuts[(cuts > 0) & (cuts < len(data))]
    first[joints], last[joints - 1] = inside[joints], inside[joints - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    # Sums of bytes times powers of an odd number; shifted back to its start, a word's part depends on the word alone.
    step, back = _powers(max(BATCH_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * step[:len(data)])])
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return Words(data, starts, ends, np.maximum(hashes, np.uint64(1)), np.searchsorted(starts, cuts))


def in_parts(batches: Iterator[pa.RecordBatch], size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts of about ``size`` bytes of ``text``; one longer text is a part of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        # A part ends before the row that would take it past the size.
        total, start = np.cumsum(lengths), 0
        while start < len(lengths):
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
