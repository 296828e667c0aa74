"""Periodic runs against a search over every period and start."""

import random
import re

import numpy as np
import pytest

from diaryfuse.llm.periodic_runs import collapse_periodic_runs, find_runs


def expected(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)  # smaller periods come first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def coded(words):
    known = {}
    return np.array([known.setdefault(w, len(known)) for w in words] + [len(known)], np.int64)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_all_runs_of_random_words(letters, shortest):
    draw = random.Random(letters)
    for size in [0, 1, 2, 3, *range(4, 90, 5)]:
        words = [draw.randrange(letters) for _ in range(size)]
        assert [tuple(r) for r in find_runs(coded(words), shortest).tolist()] == expected(words, shortest)


def test_nested_and_overlapping_runs():
    words = (["a"] * 7 + ["b"]) * 5 + ["a"] * 40 + list("xyz" * 9) + list("zyzyzyzyzyzyzy") * 2
    assert [tuple(r) for r in find_runs(coded(words)).tolist()] == expected(words)


def check(docs):
    found = collapse_periodic_runs(docs).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in found) == sorted((r.doc_id is not None, r.doc_id or 0) for r in docs.collect())
    given = {}
    for r in docs.collect():
        given.setdefault(r.doc_id, []).append(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    for r in found:
        words = next(w for w in given[r.doc_id] if expected(w) == [tuple(x) for x in r.runs] and len(w) == r.n_words)
        gone = {i for start, length, period in expected(words) for i in range(start + period, start + length)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_rows(docs_of):
    phrase = "over and over again "
    rows = [(1, phrase * 9 + "end"), (1, phrase * 9 + "end"), (2, None), (3, ""), (None, phrase * 3), (4, " \t\n"), (5, "na na " * 20),
            (6, phrase * 2), (7, "one\x1ftwo three\n" * 5), (8, "word " * 500), (9, " ".join(map(str, range(500))))]
    check(docs_of(rows).withColumnRenamed("source", "runs"))


def test_whole_table(spark, data_root):
    check(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("n_chars < 4000"))


def test_empty_table(docs_of):
    assert collapse_periodic_runs(docs_of([])).count() == 0
