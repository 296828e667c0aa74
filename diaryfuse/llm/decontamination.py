"""Finding benchmark passages in documents: a prefix-filtered join that ends in exact comparison.

An item is contained in a document where 13 consecutive words of it are. All shingles
of such a window then occur as well, so the one that is rarest in the documents is enough to find
candidates, and a window with a shingle that no document has needs no search at all. The place of the
shingle in the window says where the whole window has to lie; there the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from diaryfuse.llm.hash_filter import HashFilter
from diaryfuse.llm.hashing import hash_each, hash_windows
from diaryfuse.llm.tables import SLICE_BYTES, slices, written

WINDOW = 13
#: Words of a shingle; a shorter window is one shingle.
SHINGLE = 3
#: The most frequent shingles, whose occurrences are spread over ``PARTS`` join keys each. Any other
#: shingle has at most a thousandth of all occurrences.
FREQUENT = 1000
PARTS = 32

_NEAR = "array<struct<shingle:long,at:int,before:int,context:string>>"
#: A-Z become a-z; every other ASCII character but a-z and 0-9 becomes a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Item, words and shingles of each window; an item of fewer words is one window, one without words none."""
    for batch in slices(batches):
        rows = []
        for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
            words = plain_words(text)
            if words:
                size = min(window, len(words))
                width = min(SHINGLE, size)
                shingles = hash_windows(hash_each(words), width).view(np.int64)
                names = [word.decode() for word in words]
                rows += [(item, names[i:i + size], shingles[i:i + size - width + 1]) for i in range(len(words) - size + 1)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())))], ["item", "words", "shingles"])


def _held(words: list[list[bytes]], widths: list[int], table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and hash of the texts' shingles that are in a hash filter."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    text = np.repeat(np.arange(counts.size), counts)
    place = np.arange(text.size) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    hashes = hash_each(list(chain.from_iterable(words)))
    for width in widths:
        found = hash_windows(hashes, width)
        at = np.flatnonzero(HashFilter.held(table, found) & (left[:found.size] >= width))
        yield text[at], place[at], found[at]


def _counts(batches: Iterator[pa.RecordBatch], widths: list[int], wanted: HashFilter) -> Iterator[pa.RecordBatch]:
    """How often each wanted shingle occurs in a slice of documents."""
    table = wanted.table()
    for batch in slices(batches):
        words = [plain_words(text) for text in batch.column("text").to_pylist()]
        for _, _, found in _held(words, widths, table):
            shingles, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])


def _parts(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size > SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _search(widths: list[int], wanted: HashFilter, window: int) -> Column:
    """Number of words of a text, and its wanted shingles with the words that a window around each can have."""

    def rows(texts: list[str | None], table: np.ndarray) -> Iterator[tuple[int, list[dict]]]:
        words = [plain_words(text) for text in texts]
        near: list[list[dict]] = [[] for _ in texts]
        for found in _held(words, widths, table):
            for text, at, shingle in zip(found[0].tolist(), found[1].tolist(), found[2].view(np.int64).tolist()):
                first = max(0, at - window + 1)
                near[text].append({"shingle": shingle, "at": at, "before": at - first,
                                   "context": b" ".join(words[text][first:at + window]).decode()})
        return zip(map(len, words), near)

    @F.pandas_udf(f"words int, near {_NEAR}")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = wanted.table()
        for batch in batches:
            yield pd.DataFrame([row for part in _parts(batch) for row in rows(part, table)], columns=["words", "near"])

    return search


def _rarest(docs: DataFrame, text_col: str, windows: DataFrame, widths: list[int]) -> DataFrame:
    """The shingle of each window that the documents have least often, and its place; only windows whose shingles all occur."""
    shingles = windows.select("words", "items", F.posexplode("shingles").alias("place", "shingle"))
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(
        partial(_counts, widths=widths, wanted=HashFilter(shingles, "shingle")), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return shingles.join(counts, "shingle", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("rarest"),
        F.first("items").alias("items")).where("rarest.n > 0").select("rarest.*", "words", "items")


def _occurrences(near: DataFrame, rarest: DataFrame) -> DataFrame:
    """Number of covered words and items by ``row``, from the wanted shingles of the documents."""
    frequent = [r.shingle for r in rarest.select("shingle", "n").distinct().orderBy(F.desc("n"), "shingle").limit(FREQUENT).collect()]
    is_frequent = F.col("shingle").isin(frequent)
    near = near.withColumn("part", F.when(is_frequent, F.pmod(F.xxhash64("row", "at"), F.lit(PARTS)).cast("int")).otherwise(0))
    rarest = rarest.withColumn("part", F.explode(
        F.when(is_frequent, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))))
    size, begin = F.size("words"), F.col("before") - F.col("place")
    there = F.slice(F.split("context", " "), F.greatest(begin, F.lit(0)) + 1, size)
    first = F.col("at") - F.col("place")
    spans = near.join(rarest, ["shingle", "part"]).where((begin >= 0) & (there == F.col("words"))).groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct(first.alias("first"), (first + size).alias("next")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("until"), F.lit(0).alias("n")), lambda so_far, span: F.struct(
            F.greatest(so_far["until"], span["next"]).alias("until"),
            (so_far["n"] + F.greatest(span["next"] - F.greatest(span["first"], so_far["until"]), F.lit(0))).alias("n")),
        lambda so_far: so_far["n"])
    return spans.select("row", covered.alias("n_hit"), "items")


def mark_contamination(docs: DataFrame, benchmark: DataFrame, output: str = "benchmark_hits", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``output``: what each text has in common with the benchmark.

    The struct has ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items``
    (ids as strings, sorted) and ``contaminated``: whether hits are a twentieth of the
    words or more. Texts and windows are compared word by word. A null text has no words;
    items with a null text are skipped, those with a null id are listed as an empty string. An
    existing column ``output`` is replaced.

    Both tables may be of any size. The documents are read twice and written once, with the few words around each
    shingle that may belong to a window; only those words are joined with the benchmark, and only documents that have some
    are shuffled to get their result.
    """
    own = "_found"
    while any(name.startswith(own) for name in docs.columns):
        own += "_"
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    windows = written(items.mapInArrow(
        partial(_windows, window=window), "item string, words array<string>, shingles array<long>").groupBy("words").agg(
        F.collect_set("item").alias("items"), F.first("shingles").alias("shingles")), "benchmark-windows")
    widths = [r.width for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("width")).distinct().collect()]
    rarest = written(_rarest(docs, text_col, windows, widths), "rarest-shingles")
    marked = written(docs.withColumn(own, _search(widths, HashFilter(rarest, "shingle"), window)(F.col(text_col))).withColumn(
        f"{own}_row", F.monotonically_increasing_id()), "documents-near-benchmark")
    row, near = F.col(f"{own}_row").alias("row"), F.col(own)["near"]
    found = _occurrences(marked.select(row, F.explode(near).alias("near")).select("row", "near.*"), rarest).select(
        F.col("row").alias(f"{own}_row"), F.struct("n_hit", "items").alias(f"{own}_hits"))
    none = F.lit(None).cast(found.schema[f"{own}_hits"].dataType)
    some = marked.where(F.size(near) > 0).join(found, f"{own}_row", "left")
    rest = marked.where(F.size(near) == 0).withColumn(f"{own}_hits", none)
    words, hits = F.col(own)["words"], F.col(f"{own}_hits")
    n_hit = F.coalesce(hits["n_hit"], F.lit(0))
    result = F.struct(
        words.alias("n_words"), n_hit.alias("n_hit"), F.coalesce(hits["items"], F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit.cast("long") >= words)).alias("contaminated"))
    return some.unionByName(rest).withColumn(output, result).select(*docs.columns, *[output] * (output not in docs.columns))
