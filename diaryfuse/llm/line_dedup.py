"""Removal of passages of several lines that repeat across documents.

Texts are cut into chunks of lines at places that their own content chooses. A rolling hash of each two neighbouring
lines says in which of two chunkings a chunk may end there. Chunks may start at every line, have two lines
at least and some number of words. As nothing outside a chunk decides where it begins or ends, a repeated passage has the same
chunks whatever text is around it, and as the two chunkings complement each other, each stretch that is just
long enough is a chunk in one of them. Of equal chunks, the first one stays.

Hashes of chunks are compared first. Only chunks whose hash comes again are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from diaryfuse.llm.hash_filter import HashFilter
from diaryfuse.llm.hashing import hash_each, hash_windows
from diaryfuse.llm.tables import slices, written

#: Words from which a repeated passage is removed; closing braces, short answers and the like stay.
LEAST_WORDS = 16

_CHUNKS = "hash long, id long, first int, last int, repeated boolean"


def _line_chunks(lines: list[bytes], least_words: int) -> np.ndarray:
    """Rows ``first line, last line`` of the chunks of a text. Blank lines do not count, but belong to the chunk around them."""
    filled = np.array([i for i, line in enumerate(lines) if line and not line.isspace()], np.int64)
    if filled.size < 2:
        return np.empty((0, 2), np.int64)
    rolling = hash_windows(hash_each([lines[i] for i in filled]), 2)
    upto = np.cumsum([0] + [len(lines[i].split()) for i in filled])
    start = np.arange(filled.size)
    shortest = np.maximum(start + 1, np.searchsorted(upto, upto[:-1] + least_words) - 1)  # where two lines and enough words are reached
    found = []
    for chunking in (0, 1):
        ends = np.flatnonzero(rolling >> np.uint64(63) == chunking) + 1
        place = np.searchsorted(ends, shortest)
        fits = place < ends.size
        found.append(np.stack([filled[start[fits]], filled[ends[place[fits]]]], axis=1))
    return np.concatenate(found)


def _chunked(batch: pa.RecordBatch, least_words: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Document, first and last line, and bytes of every chunk."""
    for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
        lines = text.encode().split(b"\n")
        for first, last in _line_chunks(lines, least_words).tolist():
            yield doc, first, last, b"\n".join(lines[first:last + 1])


def _hashes(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """Chunks by hash. Within a slice they are compared at once, so a frequent one has few rows to be compared with others."""
    for batch in slices(batches):
        first: dict[bytes, tuple[int, int, int]] = {}
        repeats = []
        for *at, chunk in _chunked(batch, least_words):
            at = tuple(at)
            best = first.setdefault(chunk, at)
            if at != best:
                first[chunk] = min(at, best)
                repeats.append((chunk, max(at, best)))
        rows = [(*at, False) for at in first.values()] + [(*at, True) for _, at in repeats]
        if rows:
            keys = hash_each([*first, *(chunk for chunk, _ in repeats)]).view(np.int64)
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             [c.split()[0] for c in _CHUNKS.split(", ")])


def _bytes(batches: Iterator[pa.RecordBatch], least_words: int, wanted: HashFilter) -> Iterator[pa.RecordBatch]:
    """The text of chunks whose hash comes again, once for each slice."""
    table = wanted.table()
    for batch in slices(batches):
        chunks = list({chunk: None for *_, chunk in _chunked(batch, least_words)})
        keys = hash_each(chunks)
        held = HashFilter.held(table, keys)
        yield pa.RecordBatch.from_arrays([pa.array(keys[held].view(np.int64)), pa.array([c for c, h in zip(chunks, held) if h], pa.binary())], ["hash", "chunk"])


def _without(batches: Iterator[pa.RecordBatch], text_col: str, found: str, length_col: str | None) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text_col):
        texts = batch.column(text_col).to_pylist()
        for row, gone in enumerate(batch.column(found).to_pylist()):
            if gone:
                dropped = {line for chunk in gone for line in range(chunk["first"], chunk["last"] + 1)}
                texts[row] = "\n".join(line for i, line in enumerate(texts[row].split("\n")) if i not in dropped)
        columns = {name: batch.column(name) for name in batch.schema.names if name != found}
        kind = columns[text_col].type
        columns[text_col] = pa.array(texts, kind)
        if length_col:
            columns[length_col] = pa.array([None if t is None else len(t) for t in texts], columns[length_col].type)
        yield pa.RecordBatch.from_pydict(columns)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str | None = None,
                          least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without passages of two or more lines that came before, in a smaller id or earlier in the text.

    A passage goes if it has ``least_words`` words. What is left of it at its end can be lines that are too short to make another
    chunk. Chunks are judged on the input; of each line that goes, an equal one stays where it came first. All
    rows and columns stay, also of texts that become empty; ``length_col`` gets the new number of characters. A row with a null id or text
    stays as it is and removes nothing. Rows that share an id should share their text: lines are removed from all of them.
    """
    found = "_repeated_chunks"
    while found in docs.columns:
        found += "_"
    known = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chunks = written(known.mapInArrow(partial(_hashes, least_words=least_words), _CHUNKS), "line-chunks")
    compared = chunks.where("not repeated")
    place = F.struct("id", "first", "last")
    again = written(compared.groupBy("hash").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where(
        "earliest != latest").select("hash", "earliest"), "repeated-hashes")
    contents = known.mapInArrow(partial(_bytes, least_words=least_words, wanted=HashFilter(again, "hash")), "hash long, chunk binary")
    equal = contents.groupBy("hash").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b")).where("a = b").select("hash")
    later = compared.join(again.join(equal, "hash"), "hash").where(place != F.col("earliest"))
    gone = later.select("id", "first", "last").union(chunks.where("repeated").select("id", "first", "last")).groupBy(
        F.col("id").alias("_of")).agg(F.collect_set(F.struct("first", "last")).alias(found))
    joined = docs.join(gone, docs[id_col].cast("long") == gone["_of"], "left").select(*[docs[c] for c in docs.columns], found)
    return joined.mapInArrow(partial(_without, text_col=text_col, found=found, length_col=length_col), docs.schema)
