"""SimHash near-duplicates: 64-bit fingerprints that differ in few bits are linked.

Candidate pairs come from a ring of segments. If two fingerprints differ in at most
``d`` bits, cut into ``d + 1`` segments around a ring, then from some start the
differences summed over the first 1, 2, ... segments never exceed their share
``floor(length * d / (d + 1))`` of the budget. So the first segment agrees and the
second differs in at most one bit, that is, two of its three parts agree. These bits
are the join key; the longer chain is checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from diaryfuse.llm.components import connected_components
from diaryfuse.llm.tables import slices, texts, written

HASH_SEED = 42
#: Fingerprints with one key that a task compares directly; keys with more are split further.
LARGEST_RUN = 1 << 16
#: Hashes whose bits are counted at once.
_COUNTED = 1 << 16
#: Ids are below this.
_NO_ID = 1 << 62


def fingerprint(text: str, shingle: int) -> int:
    """SimHash over the shingles of ``shingle`` words, repeats included; A-Z are lower-cased.

    Fewer words make one shingle; no words give 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, hashes.size, _COUNTED):
        bits = np.unpackbits(hashes[i:i + _COUNTED].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > hashes.size).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "bits"])


def _ring(distance: int) -> list[int]:
    """Masks of ``distance + 1`` segments that together cover 64 bits."""
    cuts = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _parts(mask: int, count: int) -> list[int]:
    """The set bits of ``mask`` dealt to ``count`` masks."""
    bits = [i for i in range(64) if mask >> i & 1]
    return [sum(1 << i for i in bits[k::count]) for k in range(count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keys(distance: int) -> list[tuple[int, int]]:
    """Start segment and mask of each join key; at least one key of a linked pair is equal."""
    ring = _ring(distance)
    return sorted({(i, first | a | b) for i, first in enumerate(ring)
                   for a, b in combinations(_parts(ring[(i + 1) % len(ring)], 3), 2)})


def _linked(a: np.ndarray, b: np.ndarray, start: int, ring: list[int]) -> np.ndarray:
    """Whether each pair keeps within its budget along the whole chain from ``start``."""
    differing, distance = a ^ b, len(ring) - 1
    chain, fits = 0, np.ones(differing.shape, bool)
    for length in range(1, len(ring) + 1):
        chain |= ring[(start + length - 1) % len(ring)]
        fits &= np.bitwise_count(differing & np.uint64(chain)) <= length * distance // len(ring)
    return fits


def _run_links(bits: np.ndarray, start: int, ring: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked within a run: each fingerprint is compared with those not reached yet."""
    left, right, rest = [], [], np.arange(bits.size)
    while rest.size:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and rest.size:
            at = frontier.pop()
            near = _linked(bits[at], bits[rest], start, ring)
            if near.any():
                reached, rest = rest[near], rest[~near]
                frontier.extend(reached)
                left.append(np.full(reached.size, at))
                right.append(reached)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links(batches: Iterator[pa.RecordBatch], distance: int, largest: int) -> Iterator[pa.RecordBatch]:
    """Links within the runs of equal keys of rows sorted by key.

    Returns rows ``a``, ``b`` of linked nodes. Rows of a run above ``largest`` come
    back as they are (``mask`` is not null), to be split by more bits.
    """
    ring = _ring(distance)
    names = ["start", "mask", "value", "bits", "node"]

    def out(a, b, rows=None) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()), *([none] * 3 if rows is None else map(pa.array, rows))],
            ["a", "b", "start", "mask", "bits"])

    def whole(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Links of complete runs."""
        if not rows[0].size:
            return
        start, mask, value, bits, node = rows
        new = np.flatnonzero((start[1:] != start[:-1]) | (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])) + 1
        first = np.concatenate([[0], new])
        length = np.diff(np.append(first, start.size))
        left, right = [], []
        for segment in np.unique(start):  # runs of two, by far the most, all at once
            at = first[(length == 2) & (start[first] == segment)]
            at = at[_linked(bits[at].view(np.uint64), bits[at + 1].view(np.uint64), int(segment), ring)]
            left.append(at), right.append(at + 1)
        for at, n in zip(first[length > 2].tolist(), length[length > 2].tolist()):
            a, b = _run_links(bits[at:at + n].view(np.uint64), int(start[at]), ring)
            left.append(a + at), right.append(b + at)
        yield out(node[np.concatenate(left)], node[np.concatenate(right)])

    held, passing = [np.empty(0, np.int64)] * 5, None
    for batch in batches:
        rows = [batch.column(name).to_numpy() for name in names]
        if not rows[0].size:
            continue
        if passing is not None:  # the rest of a run that is too large
            same = (rows[0] == passing[0]) & (rows[1] == passing[1]) & (rows[2] == passing[2])
            yield out(rows[4][same], rows[4][same], [rows[i][same] for i in (0, 1, 3)])
            rows = [x[~same] for x in rows]
            if not rows[0].size:
                continue
            passing = None
        rows = [np.concatenate(x) for x in zip(held, rows)]
        last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]) & (rows[2] == rows[2][-1])
        yield from whole([x[~last] for x in rows])
        held = [x[last] for x in rows]
        if held[0].size > largest:
            passing = [x[0] for x in held[:3]]
            yield out(held[4], held[4], [held[i] for i in (0, 1, 3)])
            held = [x[:0] for x in held]
    yield from whole(held)


def near_links(nodes: DataFrame, distance: int, largest_run: int = LARGEST_RUN) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` whose distinct ``bits`` differ in ``distance`` bits or fewer.

    Not every near pair has a row of its own: links that connect the same nodes suffice.
    A key with more than ``largest_run`` fingerprints is split: of ``distance + 1``
    parts of its open bits, a near pair agrees in one. With each split fewer
    bits stay open, which bounds the number of distinct fingerprints that share a key.
    """
    largest_run = max(largest_run, 2 << distance)  # so a key that is split has over ``distance + 1`` open bits
    keys = F.array(*[F.struct(F.lit(start).cast("long").alias("start"), F.lit(_signed(mask)).cast("long").alias("mask"))
                     for start, mask in _keys(distance)])
    rows = nodes.select("node", "bits", F.inline(keys))
    found = []
    while True:
        rows = rows.withColumn("value", F.col("bits").bitwiseAND(F.col("mask")))
        step = written(
            rows.select("start", "mask", "value", "bits", "node").repartition("start", "mask", "value")
            .sortWithinPartitions("start", "mask", "value")
            .mapInArrow(partial(_links, distance=distance, largest=largest_run),
                        "a long, b long, start long, mask long, bits long"), "near-links")
        found.append(step.where("mask is null").select("a", "b"))
        large = step.where("mask is not null")
        masks = [r[0] for r in large.select("mask").distinct().collect()]  # as many as there are keys
        if not masks:
            break
        finer = {m: [m | _signed(p) for p in _parts(~m & (1 << 64) - 1, distance + 1)] for m in masks}
        table = F.create_map(*[x for m, more in finer.items() for x in (
            F.lit(m).cast("long"), F.array(*[F.lit(v).cast("long") for v in more]))])
        rows = large.select(F.col("a").alias("node"), "bits", "start", F.explode(table[F.col("mask")]).alias("mask"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                          text_col: str = "text", largest_run: int = LARGEST_RUN) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id among all documents reachable over links of at most ``distance``
    differing bits. Texts without words, null and empty ones included, have the
    fingerprint 0 and are linked like any other. A row with a null id gets its
    group as well, which is null if no member has an id. Ids are below 2**62. Other columns are ignored.
    """
    prints = written(texts(docs, id_col, text_col).mapInArrow(
        partial(_fingerprints, shingle=shingle), "id long, bits long"), "simhash")
    # Fingerprints without any id are linked too: their stand-ins are above all ids, so they are never the smallest of a group with one.
    stand_in = F.lit(_NO_ID) + F.shiftrightunsigned(F.xxhash64("bits"), 2)
    nodes = written(prints.groupBy("bits").agg(F.coalesce(F.min("id"), stand_in).alias("node"), F.count("*").alias("copies")), "simhash-nodes")
    roots = connected_components(near_links(nodes, distance, largest_run))
    groups = written(nodes.join(roots, "node", "left").select(
        "bits", "copies", F.coalesce("root", "node").alias("component_id")), "simhash-groups")
    # A fingerprint that over a thousandth of all rows have is frequent. There are fewer than a thousand of them, so they are sent
    # to all tasks, and no task gets all copies of one.
    frequent = F.col("copies") * 1000 > F.lit(prints.count())
    looked_up = prints.join(F.broadcast(groups.where(frequent).drop("copies")), "bits", "left")
    rest = looked_up.where("component_id is null").select("bits", "id").join(groups.where(~frequent).drop("copies"), "bits")
    return looked_up.where("component_id is not null").select("bits", "id", "component_id").union(rest).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component_id") < _NO_ID, F.col("component_id")).alias("component_id"))
