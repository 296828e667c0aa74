"""A set of hashes of fixed size, for tasks to leave out what a later join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

_WORD_BITS = 21  # the set is 2**21 words of 64 bits


class HashFilter:
    """Holds every hash it was made from, and takes a few others for its own. It only saves work: joins decide."""

    def __init__(self, hashes: DataFrame, column: str):
        """At most 2**21 rows come to the driver, however many hashes there are."""
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {58 - _WORD_BITS}) & 63 as int))")
        words = hashes.groupBy(F.shiftrightunsigned(column, 64 - _WORD_BITS).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
        self.words, self.bits = words["word"].to_numpy(np.int64), words["bits"].to_numpy(np.int64).view(np.uint64)

    def __bool__(self) -> bool:
        return self.words.size > 0

    def table(self) -> np.ndarray:
        """What :meth:`held` looks up, 16 MB."""
        dense = np.zeros(1 << _WORD_BITS, np.uint64)
        dense[self.words] = self.bits
        return dense

    @staticmethod
    def held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        word, bit = hashes >> np.uint64(64 - _WORD_BITS), hashes >> np.uint64(58 - _WORD_BITS) & np.uint64(63)
        return table[word.astype(np.int64)] >> bit & np.uint64(1) == 1
