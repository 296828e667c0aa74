"""A Merkle manifest of a table: a digest of every row and one root for all of them.

The rows of each group, in order of their id, are the leaves of a tree whose nodes have up to
eight children; the trees' roots are the leaves of one more tree. A copy of the table is
checked row by row with proofs, the siblings on the way from a leaf to the root. Proofs of
neighbouring rows share most siblings, so they are made for blocks of leaves: the
coordinates that a block lacks are collected once, looked up once, and what can be
derived from its own leaves is never looked up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from diaryfuse.llm.tables import written
from diaryfuse.operators.dense_ids import RowOrder

FANOUT = 8
#: Leaves whose proofs are made together. A whole subtree, so its inner nodes are all derived.
BLOCK = FANOUT ** 4
#: The tree over the roots of the groups' trees, which are numbered from 0.
TOP = -1

_PROOF = "group_key string, id long, digest string, received string, proof string, subroot string, root string, folded_root string"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the columns' values, each after its length in bytes; a null is a dash, so no two rows read alike."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: ``group_key``, ``id``, ``digest``, ``tree``, ``size``, ``position``; ``nodes``: ``tree``, ``level``,
    ``position``, ``digest``; ``root``: null for an empty table; ``trees``: number of groups; ``columns``: what a digest covers."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    trees: int
    columns: tuple[str, ...]


def _digests(docs: DataFrame, columns: Sequence[str], group_col: str, id_col: str) -> DataFrame:
    return docs.select(F.col(group_col).cast("string").alias("group_key"), F.col(id_col).cast("long").alias("id"),
                       row_digest(columns).alias("digest"))


def _inner_nodes(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """One table for each level above ``leaves`` (``tree``, ``size``, ``position``, ``digest``); ``size`` is a tree's number of leaves."""
    levels, level, below = [], 0, leaves
    while FANOUT ** level < largest:
        children = below.where(f"size > {FANOUT ** level}").select(
            "tree", "size", F.expr(f"position div {FANOUT}").alias("parent"), F.struct("position", "digest").alias("child"))
        joined = F.array_join(F.transform(F.array_sort(F.collect_list("child")), lambda c: c["digest"]), "")
        below = written(children.groupBy("tree", "size", F.col("parent").alias("position")).agg(
            F.sha2(joined, 256).alias("digest")), "manifest-level")
        level += 1
        levels.append(below.withColumn("level", F.lit(level)))
    return levels


def build_manifest(docs: DataFrame, columns: Sequence[str], group_col: str = "lang", id_col: str = "doc_id") -> Manifest:
    """Digest the ``columns`` of every row and build the trees over them.

    Rows of a group ascend by id, null first, then by digest, so tables with the same rows have the same root
    however they are stored; rows with null or repeated ids are leaves like any other. Groups ascend by their text's
    bytes, null first. A group with one row has that row's digest as its root.
    """
    rows = RowOrder(_digests(docs, columns, group_col, id_col), ["group_key", "id", "digest"]).number("number")
    groups = rows.groupBy("group_key").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    groups = written(RowOrder(groups, ["group_key"]).number("tree").withColumn("tree", F.col("tree") - 1), "manifest-groups")
    trees, largest = groups.agg(F.count("*"), F.max("size")).first()
    named = groups.withColumnRenamed("group_key", "group_name")
    leaves = written(rows.join(named, F.col("group_key").eqNullSafe(F.col("group_name"))).select(
        "group_key", "id", "digest", "tree", "size", (F.col("number") - F.col("first")).alias("position")), "manifest-leaves")

    coordinates = ["tree", "level", "position", "digest"]
    lowest = leaves.withColumn("level", F.lit(0))
    levels = [lowest, *_inner_nodes(leaves, largest or 0)]
    roots = None
    for level, nodes in enumerate(levels):  # each tree ends at the first level with a single node
        single = nodes.where(f"size <= {FANOUT ** level}" + (f" and size > {FANOUT ** (level - 1)}" if level else ""))
        found = single.select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"),
                              F.col("tree").alias("position"), "digest")
        roots = found if roots is None else roots.union(found)
    roots = written(roots, "manifest-roots")
    levels += [roots.withColumn("level", F.lit(0)), *_inner_nodes(roots, trees)]
    nodes = levels[0].select(*coordinates)
    for more in levels[1:]:
        nodes = nodes.union(more.select(*coordinates))
    top = levels[-1].select("digest").first()
    return Manifest(leaves, nodes, top and top[0], trees, tuple(columns))


def _climb(known: set[int], size: int) -> Iterator[tuple[int, set[int], int]]:
    """Level, the parents of the known nodes, and the level's number of nodes, from the leaves up to below the root."""
    level = 0
    while size > 1:
        known = {position // FANOUT for position in known}
        yield level, known, size
        size, level = -(-size // FANOUT), level + 1


def _children(parent: int, size: int) -> range:
    return range(parent * FANOUT, min(size, (parent + 1) * FANOUT))


def _missing(leaves: pa.Table) -> pa.Table:
    """Coordinates of the siblings that a block's proofs need and that its own leaves do not give."""
    first = {name: leaves.column(name)[0].as_py() for name in ("block", "tree", "size", "trees")}
    rows = []
    for tree, known, size in ((first["tree"], set(leaves.column("position").to_pylist()), first["size"]),
                              (TOP, {first["tree"]}, first["trees"])):
        for level, parents, count in _climb(known, size):
            rows += [(first["tree"], first["block"], tree, level, child)
                     for parent in parents for child in _children(parent, count) if child not in known]
            known = parents
    names = ["of_tree", "block", "tree", "level", "position"]
    return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names)


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Derive a block's inner nodes, then the proof of each leaf and the root that follows from the received digest."""
    names = [column.split()[0] for column in _PROOF.split(", ")]
    kinds = [pa.int64() if name == "id" else pa.string() for name in names]
    if not leaves.num_rows:
        return pa.table([pa.array([], kind) for kind in kinds], names)
    tree, size, trees = (leaves.column(name)[0].as_py() for name in ("tree", "size", "trees"))
    rows = leaves.select(["group_key", "id", "digest", "received", "position"]).to_pylist()
    known = {(t, level, p): d.encode() for t, level, p, d in zip(
        *(fetched.column(name).to_pylist() for name in ("tree", "level", "position", "digest")))}
    known |= {(tree, 0, row["position"]): row["digest"].encode() for row in rows}

    def derive(of: int, positions: set[int], count: int) -> bytes:
        """All nodes above ``positions``; returns the root."""
        top = (0, next(iter(positions)))
        for level, parents, n in _climb(positions, count):
            for parent in parents:
                run = b"".join(known[of, level, child] for child in _children(parent, n))
                known[of, level + 1, parent] = sha256(run).hexdigest().encode()
                top = (level + 1, parent)
        return known[(of, *top)]

    subroot = derive(tree, {row["position"] for row in rows}, size)
    known[TOP, 0, tree] = subroot
    root = derive(TOP, {tree}, trees)
    found = []
    for row in rows:
        folded, proof = row["received"] and row["received"].encode(), sha256()
        for of, position, count in ((tree, row["position"], size), (TOP, tree, trees)):
            for level, (parent,), n in _climb({position}, count):
                run = [known[of, level, child] for child in _children(parent, n)]
                own = position - parent * FANOUT
                proof.update(b"".join(run[:own] + run[own + 1:]))
                if folded:
                    run[own] = folded
                    folded = sha256(b"".join(run)).hexdigest().encode()
                position = parent
        found.append((row["group_key"], row["id"], row["digest"], row["received"], proof.hexdigest(),
                      subroot.decode(), root.decode(), folded and folded.decode()))
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names)


def verify(copy: DataFrame, manifest: Manifest, group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Check each row of a ``copy`` of the table, or of a part of it, against the manifest.

    Returns one row for each row of the copy: ``group_key``, ``id``, ``digest`` (as recorded), ``received`` (as the copy has
    it), ``proof`` (SHA-256 of the siblings from leaf to root), ``subroot``, ``root``, ``folded_root`` (from the received
    digest and the siblings) and ``verified``. A row whose group and id are not in the manifest has nulls and is not
    verified. Rows that share a group and an id are matched to the recorded ones in order of their digests, so if one of
    them is altered, the others may fail with it.
    """
    turn = F.row_number().over(Window.partitionBy("group_key", "id").orderBy("digest")).alias("turn")
    received = _digests(copy, manifest.columns, group_col, id_col).select("group_key", "id", F.col("digest").alias("received"), turn)
    recorded = manifest.leaves.select(F.col("group_key").alias("_group"), F.col("id").alias("_id"), "digest", "tree", "size",
                                      "position", turn.alias("_turn"))
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in (("group_key", "_group"), ("id", "_id"), ("turn", "_turn"))]
    rows = written(received.join(recorded, same, "left").select(
        "group_key", "id", "digest", "received", "tree", "size", "position", F.lit(manifest.trees).cast("long").alias("trees"),
        F.expr(f"position div {BLOCK}").alias("block")), "manifest-rows")

    found = rows.where("tree is not null")
    needed = found.groupBy("tree", "block").applyInArrow(_missing, "of_tree long, block long, tree long, level long, position long")
    nodes = manifest.nodes.withColumn("level", F.col("level").cast("long"))
    fetched = needed.join(nodes, ["tree", "level", "position"])
    proved = found.groupBy("tree", "block").cogroup(fetched.groupBy("of_tree", "block")).applyInArrow(_prove, _PROOF)
    unknown = rows.where("tree is null").select("group_key", "id", "digest", "received", *[
        F.lit(None).cast("string").alias(c) for c in ("proof", "subroot", "root", "folded_root")])
    return proved.union(unknown).withColumn("verified", F.coalesce(F.col("folded_root") == F.lit(manifest.root), F.lit(False)))
