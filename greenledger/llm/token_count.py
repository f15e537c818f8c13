"""Count tokens of whole texts, encoding huge ones in overlapping chunks.

A piece encoder slows down on very long inputs and holds all of their pieces at once.  Long
texts are therefore encoded chunk by chunk, each chunk starting inside the one before it.  Two
neighbours are spliced where both encodings have the same two pieces next to each other: every
adjacent pair of the spliced result then stands in an encoding of its own, which is what makes
a merge encoding the only one.  Where an overlap shows no such place it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, OVERLAP = 1 << 14, 64


class PieceCounter:
    """A sentencepiece model and the number of characters that each of its pieces covers."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        # A byte piece covers a character only with its first byte; continuation bytes cover none.
        self.widths = np.array([
            int(not 0x80 <= int(self.model.id_to_piece(i)[3:5], 16) < 0xC0) if self.model.is_byte(i)
            else len(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())])

    def _ends(self, text: str) -> np.ndarray:
        """Where each piece of ``text`` ends, in characters; the encoder's added space is at -1."""
        return np.cumsum(self.widths[np.array(self.model.encode(text), int)]) - 1

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        """Number of pieces of the whole text."""
        if len(text) <= chunk:
            return len(self.model.encode(text))
        ends, start, total = self._ends(text[:chunk]), 0, 0
        while start + chunk < len(text):
            wide = overlap
            while True:
                after = start + chunk - wide
                following = self._ends(text[after:after + chunk]) + after
                splice = self._splice(ends, following, after, start + chunk)
                if splice:
                    break
                wide *= 2
                if wide >= chunk:
                    return self.count(text, 2 * chunk, overlap)
            total += splice[0]
            ends, start = following[splice[1]:], after
        return total + len(ends)

    @staticmethod
    def _splice(left: np.ndarray, right: np.ndarray, low: int, high: int) -> tuple[int, int] | None:
        """Pieces to keep of ``left`` and to skip of ``right``: both end a piece there and agree on its neighbours."""
        a, b = left[left > low], right[right < high]
        common = np.intersect1d(a, b)
        for at in common[1:-1][::-1]:
            i, j = np.searchsorted(left, at, "right"), np.searchsorted(right, at, "right")
            if i > 1 and j > 1 and i < len(left) and j < len(right) and left[i - 2] == right[j - 2] and left[i] == right[j]:
                return int(i), int(j)
        return None


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``model`` is the path of a sentencepiece model that every executor can read.  No begin, end
    or other special tokens are added.  A null or empty text has 0 tokens.  All columns pass through.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = piece_counter(model)
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("n_tokens", tokens("text"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
