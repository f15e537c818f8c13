"""Words and text keys, as Spark columns and as numpy arrays.

A word is a longest run of characters other than the six ASCII white-space
characters (space, and tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it.

    Without this, an expression that a lambda function refers to is computed for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def gram_buckets(words: Column, buckets: int) -> Column:
    """The hash bucket of every word and of every word with the one after it."""
    return let(words, lambda held: F.concat(
        F.transform(held, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int")),
        F.transform(held, lambda w, i: F.pmod(F.xxhash64(w, F.get(held, i + 1)), F.lit(buckets)).cast("int"))))


def constant_array(values: Iterable[float], kind: str = "double") -> Column:
    """A constant array column of many numbers; the optimizer turns it into one literal."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast(f"array<{kind}>")


def text_key(text: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, together a 128-bit key of a text."""
    return F.xxhash64(text), F.xxhash64(F.lit(7), text)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of the lower-cased text, in order.

    A running sum of bytes times powers of an odd number gives every word's hash as
    the difference of two sums, shifted back to the word's start with the inverse power.
    """
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(len(data), _MULTIPLIER))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    back = np.cumprod(np.full(len(data), _INVERSE))
    return mix((sums[ends] - sums[starts]) * back[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is a single run of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = mix(out * _MULTIPLIER + words[k:len(words) - size + 1 + k])
    return out
