import random

import pytest

from diaryfuse.llm.fingerprints import fingerprint, fingerprint_texts, likeness, likeness_of


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


@pytest.mark.parametrize("length", [12, 60, 400, 5000])
def test_likeness_estimates_the_share_of_common_shingles(length):
    draw, errors = random.Random(length), []
    for trial in range(60):
        words = [f"w{draw.randrange(10**6)}" for _ in range(length)]
        cut = trial * length // 60
        other = words[:cut] + [f"x{draw.randrange(10**6)}" for _ in range(length - cut)]
        a, b = " ".join(words), " ".join(other)
        errors.append(likeness(fingerprint(a), fingerprint(b)) - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)))
    assert abs(sum(errors) / 60) < (0.05 if length < 100 else 0.02)
    assert max(map(abs, errors)) < (0.6 if length < 100 else 0.12)


def test_odd_texts():
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n") == ""
    assert likeness("", "") == 1 and likeness("", fingerprint("a")) == 0
    assert fingerprint("one") == fingerprint("One ") and likeness(fingerprint("one"), fingerprint("two")) < 0.6
    assert likeness(fingerprint("a b c d e f"), fingerprint("A b c d e f")) == 1


def test_tables(spark, docs_of, data_root):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (None, "a"), (None, None), (2, ""), (3, "word " * 50_000)]
    found = fingerprint_texts(docs_of(rows), print="text", own="source").withColumn("like", likeness_of("print", "own")).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.print) for r in found), key=key) == sorted(((i, fingerprint(t)) for i, t in rows), key=key)
    assert all(r.like == likeness(r.print, fingerprint("src")) for r in found)
    assert fingerprint_texts(docs_of([]), print="text").count() == 0
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert all(r.print == fingerprint(r.text) for r in fingerprint_texts(table, print="text").collect())
