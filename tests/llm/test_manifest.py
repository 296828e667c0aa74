"""The manifest and its proofs against a plain reading of how they are defined."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from diaryfuse.llm.manifest import build_manifest, verify

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree, position):
    for nodes in tree[:-1]:
        start = position // 8 * 8
        yield nodes[start:start + 8], position - start
        position //= 8


def expected(rows):
    """(root, {(lang, id, digest): (subroot, siblings from leaf to root)})."""
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"], leaf(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([d for *_, d in sorted(groups[g], key=lambda r: (r[0], r[1] or 0, r[2]))]) for g in order]
    top = levels([t[-1][0] for t in trees])
    proofs = {}
    for place, (group, tree) in enumerate(zip(order, trees)):
        ids = sorted(groups[group], key=lambda r: (r[0], r[1] or 0, r[2]))
        for position, (_, doc, own) in enumerate(ids):
            path = [*siblings(tree, position), *siblings(top, place)]
            proofs[group, doc, own] = tree[-1][0], path
    return top[-1][0], proofs


def make(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, digest string").repartition(3)


def many(sizes):
    return [(7 * i + k, f"Text {i} é", lang, None if i % 5 else "S", i, "clash")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 8, "en": 9}, {"en": 70, None: 1, "é": 3, "z": 64}, {f"l{i}": i % 3 + 1 for i in range(20)}])
def test_proofs(spark, sizes):
    docs = make(spark, many(sizes))
    root, proofs = expected([r.asDict() for r in docs.collect()])
    manifest = build_manifest(docs, COLUMNS)
    assert manifest.root == root
    altered = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    found = verify(altered, manifest).collect()
    assert len(found) == len(proofs)
    for row in found:
        subroot, path = proofs[row.group_key, row.id, row.digest]
        assert (row.subroot, row.root) == (subroot, root)
        assert row.proof == digest(*(d for run, own in path for i, d in enumerate(run) if i != own))
        folded = row.received
        for run, own in path:
            folded = digest(*run[:own], folded, *run[own + 1:])
        assert row.folded_root == folded
        assert row.verified == (row.id % 3 > 0) == (folded == root)


def test_part_of_a_table_and_unknown_rows(spark):
    docs = make(spark, many({"en": 600, "de": 30}))
    manifest = build_manifest(docs, COLUMNS)
    part = docs.where("n_chars % 50 = 3").union(make(spark, [(-5, "new", "en", "s", 3, "")]))
    found = {r.id: r for r in verify(part, manifest).collect()}
    assert len(found) == part.count() and not found[-5].verified and found[-5].proof is None
    assert all(r.verified for r in found.values() if r.id != -5)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a", "en", "s", 1, ""), (None, "b", "en", "s", 1, ""), (1, "x", "en", "s", 1, ""), (1, "x", "en", "s", 1, ""), (1, "y", "en", "s", 1, "")]
    docs = make(spark, rows)
    manifest = build_manifest(docs, COLUMNS)
    assert [r.verified for r in verify(docs, manifest).collect()] == [True] * 5
    copy = docs.withColumn("text", F.when(F.col("text") == "y", "z").otherwise(F.col("text")))
    found = verify(copy, manifest).collect()
    assert len(found) == 5 and all(r.verified for r in found if r.id is None) and not all(r.verified for r in found)


def test_empty_table(spark):
    docs = make(spark, [])
    manifest = build_manifest(docs, COLUMNS)
    assert manifest.root is None and verify(docs, manifest).count() == 0
