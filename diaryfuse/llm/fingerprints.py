"""Document fingerprints: one-permutation MinHash over word shingles, stored as a few bits for each bin.

Every shingle is hashed once. The leading bits of the hash choose a bin, which keeps its
smallest hash. An empty bin borrows from a full one, found by a probing sequence of its own
that is the same for every text, so that two texts agree in it as often as they are alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from diaryfuse.llm.hashing import hash_each, hash_windows, mix

SHINGLE = 5
BINS = 512
#: Stored low-order bits of a bin; two unequal bins agree by chance once in 2**BITS times.
BITS = 4

_PROBES = (mix(np.arange(1, BINS * 64 + 1, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(BINS, 64)


def fingerprint(text: str | None) -> str:
    """Packed bins as hex digits, one digit for each; texts of fewer than five words are one shingle.

    A text without words, also null, has an empty fingerprint.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return ""
    hashes = np.sort(hash_windows(hash_each(words), min(SHINGLE, len(words))))
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    full = np.zeros(BINS, bool)
    full[bins[first]] = True
    values = np.zeros(BINS, np.uint8)
    values[bins[first]] = hashes[first] & np.uint64((1 << BITS) - 1)
    empty, turn = np.flatnonzero(~full), 0
    while empty.size:
        probes = (_PROBES[empty] + turn * _PROBES[empty, ::-1] + turn) % BINS
        hits = full[probes]
        found = hits.any(axis=1)
        values[empty[found]] = values[probes[found, hits[found].argmax(axis=1)]]
        empty, turn = empty[~found], turn + 1
        if turn > BINS:  # no probe met a full bin
            values[empty], empty = values[bins[0]], empty[:0]
    return (values[::2] << 4 | values[1::2]).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of common shingles, from 0 to 1, corrected for bins that agree by chance.

    Two texts without words are alike; one without words is unlike any other.
    """
    if not one or not other:
        return float(one == other)
    differing = np.frombuffer(bytes.fromhex(one), np.uint8) ^ np.frombuffer(bytes.fromhex(other), np.uint8)
    agreeing = (np.count_nonzero(differing >> 4 == 0) + np.count_nonzero(differing & 15 == 0)) / BINS
    chance = 1 / (1 << BITS)
    return max(0.0, (agreeing - chance) / (1 - chance))


@F.pandas_udf(T.StringType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """Fingerprints of a column of texts; a null one counts as empty."""
    return texts.map(fingerprint, na_action=None).astype(object)


@F.pandas_udf(T.DoubleType())
def likeness_of(one: pd.Series, other: pd.Series) -> pd.Series:
    """Likeness of two columns of fingerprints, row by row."""
    return pd.Series([likeness(a, b) for a, b in zip(one, other)], dtype=float)


def fingerprint_texts(docs: DataFrame, **texts: str | Column) -> DataFrame:
    """``docs`` with a fingerprint for each of ``texts``, given as new column and text column.

    Every row stays, whatever its other columns hold, and equal texts have equal fingerprints.
    """
    return docs.withColumns({name: fingerprint_of(text) for name, text in texts.items()})
