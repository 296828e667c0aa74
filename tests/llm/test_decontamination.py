import hashlib
import random
import re

import pytest

from diaryfuse.llm import decontamination, jobs
from diaryfuse.llm.decontamination import mark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window=13):
    words, hit, found = words_of(text), set(), set()
    for item, content in items:
        own = words_of(content)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ()
        for at in range(len(words)):
            if size and tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.fixture(params=["-1", "10m"])
def broadcasts_up_to(spark, request):
    """Small tables are joined by their keys' partitions, too."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_odd_documents_and_items(spark, docs_of, broadcasts_up_to):
    long = " ".join(f"w{i}" for i in range(40))
    items = [(1, long), (10, "Short; item"), (2, "one"), (3, None), (4, ".,;"), (None, "nameless words"), (1, long), (5, "a a a a a a a a a a a a a a")]
    rows = [(1, f"before {long} after"), (2, f"x {' '.join(long.split()[3:16])} y " + "z " * 400), (3, None), (4, ""), (5, "SHORT\tITEM one One"),
            (6, "nameless-words"), (7, " ".join(long.split()[:12])), (8, "a " * 30), (9, "short é item"), (10, f"{long} {long}"), (11, "one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = mark_contamination(docs_of(rows).withColumnRenamed("lang", "items"), table).collect()
    assert {r.doc_id: tuple(r.benchmark_hits) for r in found} == {i: expected(t, items) for i, t in rows}


@pytest.mark.parametrize("frequent", [0, 1, 1000])
def test_any_texts_with_few_different_words(spark, docs_of, monkeypatch, frequent):
    monkeypatch.setattr(decontamination, "FREQUENT", frequent)
    draw = random.Random(frequent)
    some = lambda most: " ".join(draw.choices("abc", k=draw.randint(0, most)))
    items = [(i, some(16)) for i in range(40)]
    rows = [(i, some(120)) for i in range(60)]
    found = mark_contamination(docs_of(rows), spark.createDataFrame(items, "item_id long, text string"), window=7).collect()
    assert {r.doc_id: tuple(r.benchmark_hits) for r in found} == {i: expected(t, items, 7) for i, t in rows}


def test_documents_are_not_told_apart_by_id(spark, docs_of):
    rows = [(1, "the item"), (1, "other words"), (None, "the item"), (1, "the item")]
    found = mark_contamination(docs_of(rows), spark.createDataFrame([(7, "the item")], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.benchmark_hits.n_hit) for r in found) == [
        (0, "the item", 2), (1, "other words", 0), (1, "the item", 2), (1, "the item", 2)]


def test_whole_table(spark, data_root):
    table = f"{data_root}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{table}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{table}/documents.parquet").collect()}
    rows = jobs.find_benchmark_passages(spark, table).collect()
    assert any(r.contaminated for r in rows) and len(rows) == len(texts)
    for r in rows:
        n, hit, ids, flag = expected(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(ids), flag)
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()


def test_empty_tables(spark, docs_of):
    none = spark.createDataFrame([], "item_id long, text string")
    assert mark_contamination(docs_of([]), none).count() == 0
    assert mark_contamination(docs_of([(1, "a b")]), none).first().benchmark_hits.contaminated is False
