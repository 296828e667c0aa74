"""Removal of word sequences that occur earlier in the corpus, found from difference-cover anchors.

Positions whose remainder modulo ``PERIOD`` lies in ``COVER`` are anchors. Every remainder is a
difference of two members of ``COVER``, so two equal windows, wherever they start, have anchors
at the same offset, and the hashes of the words there agree. Only
where an anchor's hash comes twice can a window repeat: from there the match is extended
to whole windows, and all but the first of equal windows are removed.

What concerns one hash, or one document, meets in one place as packed arrays: a row holds
many entries, and a hash that is frequent within a slice of documents is sent once. Texts, and
whatever compresses, are shuffled compressed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from diaryfuse.llm.hashing import hash_each, hash_windows, mix
from diaryfuse.llm.tables import slices, texts

PERIOD = 13
COVER = (0, 1, 3, 9)
WINDOW = 20
#: Text for each part that a task holds in memory; more text makes more parts, not larger ones.
PART_BYTES = 16_000_000

_AT_COVER = np.isin(np.arange(PERIOD), COVER)
_ENTRIES = "part int, hashes binary, checks binary, docs binary, places binary"
_FOUND = "part int, docs binary, places binary"


class _Words:
    """The words of several texts one after another, by their hashes."""

    def __init__(self, docs: np.ndarray, contents: list[bytes]):
        words = [text.split() for text in contents]
        self.counts = np.fromiter(map(len, words), np.int64, len(words))
        self.firsts = np.cumsum(self.counts) - self.counts
        self.hashes = hash_each(list(chain.from_iterable(words)))
        self.docs = np.repeat(docs, self.counts)
        self.places = np.arange(self.hashes.size) - np.repeat(self.firsts, self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.places


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each position lies in one of the ranges."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def _ranked(hashes, checks, docs, places) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by hash, document and place; for each entry in that order the first one of its hash, and whether it repeats."""
    order = np.lexsort((places, docs, checks, hashes))
    h, c = hashes[order], checks[order]
    new = np.ones(order.size, bool)
    new[1:] = (h[1:] != h[:-1]) | (c[1:] != c[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(order.size), 0))
    alone = new & np.append(new[1:], True)
    return order, first, ~alone


def _packed(values: np.ndarray) -> bytes:
    """Hashes as they are, other numbers compressed."""
    return values.tobytes() if values.dtype == np.uint64 else zstandard.compress(values.tobytes(), 1)


def _unpacked(parts: Iterable[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(parts if kind == "<u8" else map(zstandard.decompress, parts)), kind)


def _rows(part: np.ndarray, names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each ``part``, with the packed entries of that part."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if part.size else np.empty(0, np.int64)
    ends = np.append(cuts[1:], part.size)
    packed = [pa.array([_packed(c[a:b]) for a, b in zip(cuts, ends)], pa.binary()) for c in (c[order] for c in columns)]
    return pa.RecordBatch.from_arrays([pa.array(part[cuts], pa.int32()), *packed], ["part", *names])


def _entries(hashes, checks, docs, places, parts: int, first_stays: bool) -> Iterator[pa.RecordBatch]:
    """Send the first entry of each hash to where the hash meets its equals; the others are known to repeat."""
    order, first, repeats = _ranked(hashes, checks, docs, places)
    places, leads = places.astype(np.uint32), order[first]
    names, columns = ["hashes", "checks", "docs", "places"], [hashes, checks, docs, places]
    sent = np.sort(order[first == np.arange(order.size)])  # by document again, which compresses best
    yield _rows((mix(hashes[sent]) % np.uint64(parts)).astype(np.int32), names, [c[sent] for c in columns])
    if first_stays:
        repeats &= (docs[order] != docs[leads]) | (places[order] != places[leads])
    known = np.sort(order[repeats])
    if known.size:  # without hashes; dealt by document
        yield _rows((docs[known] % parts).astype(np.int32), names, [
            np.empty((known.size, 0), np.uint64), checks[known], docs[known], places[known]])


def _anchors(batches: Iterator[pa.RecordBatch], window: int, parts: int) -> Iterator[pa.RecordBatch]:
    width = window - PERIOD + 1
    for batch in slices(batches):
        words = _Words(batch.column("id").to_numpy(), [t.encode() for t in batch.column("text").to_pylist()])
        hashes = hash_windows(words.hashes, width)
        n = hashes.size
        at = np.flatnonzero((words.left[:n] >= width) & (words.left[:n] + words.places[:n] >= window)
                            & _AT_COVER[words.places[:n] % PERIOD])
        if at.size:
            yield from _entries(hashes[at], np.zeros(at.size, np.uint32), words.docs[at], words.places[at], parts, False)


def _repeats(batches: Iterator[pa.RecordBatch], parts: int, first_stays: bool) -> Iterator[pa.RecordBatch]:
    """Documents and places of the entries that repeat, from rows sorted by part; with ``first_stays`` all but the first."""
    held: list[tuple] = []
    last = None

    def found() -> Iterator[pa.RecordBatch]:
        compared, known = [row for row in held if row[0]], [row for row in held if not row[0]]
        hashes, checks, docs, places = (_unpacked([row[i] for row in compared], kind) for i, kind in enumerate(("<u8", "<u4", "<i8", "<u4")))
        order, first, repeats = _ranked(hashes, checks, docs, places)
        docs, places = docs[order], places[order]
        if first_stays:
            repeats &= (docs != docs[first]) | (places != places[first])
        docs = np.concatenate([docs[repeats], _unpacked([row[2] for row in known], "<i8")])
        places = np.concatenate([places[repeats], _unpacked([row[3] for row in known], "<u4")])
        held.clear()
        if docs.size:
            order = np.lexsort((places, docs))
            docs, places = docs[order], places[order]
            yield _rows((docs % parts).astype(np.int32), ["docs", "places"], [docs, places])

    for batch in batches:
        for part, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if part != last and held:
                yield from found()
            last = part
            held.append(tuple(row))
    if held:
        yield from found()


def _meet(entries: DataFrame, parts: int, first_stays: bool) -> DataFrame:
    return entries.repartitionById(parts, F.col("part")).sortWithinPartitions("part").mapInArrow(
        partial(_repeats, parts=parts, first_stays=first_stays), _FOUND)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in slices(batches):
        packed = [compress(text.encode()) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "text"])


def _with_places(docs: DataFrame, found: DataFrame, parts: int) -> DataFrame:
    """Documents behind what was found in them: both are dealt alike, and sorted so that findings come first."""
    none = F.lit(None)
    own = docs.mapInArrow(_compressed, "id long, text binary").select(F.pmod("id", F.lit(parts)).cast("int").alias("part"), F.lit(1).alias("is_doc"), "id", "text",
                      none.cast("binary").alias("docs"), none.cast("binary").alias("places"))
    rows = found.select("part", F.lit(0).alias("is_doc"), none.cast("long").alias("id"), none.cast("binary").alias("text"), "docs", "places")
    return own.union(rows).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "is_doc")


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], list[np.ndarray]]]:
    """Ids, texts and found places of slices of documents, from the rows of ``_with_places``."""
    last, held = None, []
    docs, places = np.empty(0, np.int64), np.empty(0, np.uint32)
    for batch in slices(batches):
        part, is_doc = batch.column("part").to_numpy(), batch.column("is_doc").to_numpy()
        cuts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (is_doc[1:] != is_doc[:-1])))
        for a, b in zip(cuts.tolist(), np.append(cuts[1:], part.size).tolist()):
            if part[a] != last:
                last, held = part[a], []
                docs, places = docs[:0], places[:0]
            piece = batch.slice(a, b - a)
            if not is_doc[a]:
                held += zip(piece.column("docs").to_pylist(), piece.column("places").to_pylist())
                continue
            if held:
                docs, places = (_unpacked(c, kind) for c, kind in zip(zip(*held), ("<i8", "<u4")))
                order = np.argsort(docs, kind="stable")
                docs, places, held = docs[order], places[order], []
            ids = piece.column("id").to_numpy()
            low, high = np.searchsorted(docs, ids), np.searchsorted(docs, ids, "right")
            yield ids, list(map(zstandard.decompress, piece.column("text").to_pylist())), [places[i:j].astype(np.int64) for i, j in zip(low, high)]


def _windows(batches: Iterator[pa.RecordBatch], window: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Whole windows around the anchors that repeat."""
    for ids, contents, places in _placed(batches):
        some = [i for i, p in enumerate(places) if p.size]
        if not some:
            continue
        words = _Words(ids[some], [contents[i] for i in some])
        anchors = np.concatenate([places[i] + first for i, first in zip(some, words.firsts)])
        begins = np.concatenate([np.maximum(places[i] - PERIOD + 1, 0) + first for i, first in zip(some, words.firsts)])
        at = np.flatnonzero(_marked(words.hashes.size, begins, anchors + 1) & (words.left >= window))
        if at.size:
            hashes = hash_windows(words.hashes, window)[at]
            checks = (hash_windows(mix(words.hashes), window)[at] >> np.uint64(32)).astype(np.uint32)
            yield from _entries(hashes, checks, words.docs[at], words.places[at], parts, True)


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for ids, contents, places in _placed(batches):
        counts, removed, kept = [], [], []
        for text, starts in zip(contents, places):
            words = text.split()
            counts.append(len(words))
            if starts.size:
                gone = _marked(len(words), starts, starts + window).tolist()
                words = [word for word, out in zip(words, gone) if not out]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def _parts(rows: DataFrame, part_bytes: int) -> int:
    """As many parts as the session shuffles to, or more if the texts need them."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-size // part_bytes)) | 1  # odd: ids with a common step spread, too


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                             part_bytes: int = PART_BYTES) -> DataFrame:
    """Remove each word inside ``window`` consecutive words that also start earlier: in a smaller id, or before in the text.

    Windows are judged on the texts as they come. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the kept words with one space between them. Windows are equal if 96 bits of
    two hashes are, which 10^13 different windows do not do by chance. ``window`` is at least ``PERIOD``. A null text has no words.
    Rows with a null id are left out. Rows that share an id and a text are one document, returned as often as it comes.
    A task holds what concerns about ``part_bytes`` of text, however much there is in all.
    """
    rows = texts(docs, id_col, text_col).where("id is not null")
    parts = _parts(rows, part_bytes)
    anchors = _meet(rows.mapInArrow(partial(_anchors, window=window, parts=parts), _ENTRIES), parts, first_stays=False)
    windows = _with_places(rows, anchors, parts).mapInArrow(partial(_windows, window=window, parts=parts), _ENTRIES)
    repeats = _meet(windows, parts, first_stays=True)
    return _with_places(rows, repeats, parts).mapInArrow(
        partial(_kept, window=window), "doc_id long, n_words long, n_removed long, text string")
