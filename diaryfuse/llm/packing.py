"""Packing token sequences for training: near-equal windows by multiway differencing (Karmarkar-Karp).

Full windows are cut off long documents first. What is left of many documents is
balanced over windows: partial partitions are merged so that the fullest window of one meets the
emptiest of the other. Whenever a window exceeds the capacity, more windows are used. The emptiest ones then
fill the room that is left in the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from diaryfuse.llm.encoding import encoder
from diaryfuse.llm.tables import slices, texts

CAPACITY = 4096
#: One window in so many is added at the start and whenever a window exceeds the capacity.
ADDED = 16
#: Document ends that are balanced together; more of them cost time but hardly save padding.
GROUP = 512
#: Shortest sequence that is cut to a power of two beside full windows.
SHORTEST_CUT = 64

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "padding long")


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` lists so that their total sizes are nearly equal.

    Starts with one partition for each item and merges the two with the widest
    spread, largest window with smallest, until one partition is left.
    """
    # A partition: sums in descending order, and the tree of items in each window (0: none).
    trees: list = [None, *range(len(sizes))]
    queue = []
    for i, size in enumerate(sizes):
        sums, held = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[0], held[0] = size, i + 1
        queue.append((-size, i, sums, held))
    heapify(queue)
    made = len(sizes)
    while len(queue) > 1:
        _, _, sums, held = heappop(queue)
        _, _, more, others = queue[0]
        sums, others = sums + more[::-1], others[::-1]
        merged = np.where(held == 0, others, held)
        for at in np.flatnonzero((held != 0) & (others != 0)).tolist():
            trees.append((int(held[at]), int(others[at])))
            merged[at] = len(trees) - 1
        order = np.argsort(-sums, kind="stable")
        sums, merged = sums[order], merged[order]
        made += 1
        heapreplace(queue, (int(sums[-1] - sums[0]), made, sums, merged))
    found = []
    for top in queue[0][3].tolist() if queue else []:
        items, open_ = [], [top] if top else []
        while open_:
            tree = trees[open_.pop()]
            open_.extend(tree) if isinstance(tree, tuple) else items.append(tree)
        found.append(items)
    return found


def plan(ends: list[int], capacity: int = CAPACITY) -> tuple[list[list[tuple[int, int, int]]], int]:
    """Sequences over the documents' ends: lists of ``(item, start, length)``, and how many of them are balanced.

    What is over full windows becomes sequences of a power of two, which need no padding. The
    rest is balanced over so many windows that none exceeds the capacity. That leaves room in each, so the
    emptiest windows are given up and their documents cut to fill it.
    """
    left, starts, sequences = list(ends), [0] * len(ends), []

    def cut(item: int, most: int) -> tuple[int, int, int]:
        piece = (item, starts[item], min(most, left[item]))
        starts[item] += piece[2]
        left[item] -= piece[2]
        return piece

    windows, surplus = divmod(sum(ends), capacity)
    if windows:  # a few tokens of room are better than very short sequences
        surplus = -(-surplus // SHORTEST_CUT) * SHORTEST_CUT
    item = 0
    while surplus:
        length = min(capacity, 1 << surplus.bit_length() - 1)
        surplus -= length
        sequences.append([])
        while length:
            if left[item]:
                sequences[-1].append(cut(item, length))
                length -= sequences[-1][-1][2]
            else:
                item += 1
    items = [i for i, size in enumerate(left) if size]
    full = windows
    windows += full // ADDED
    while windows:
        dealt = [[items[i] for i in window] for window in differencing([left[i] for i in items], windows)]
        if max(sum(left[i] for i in window) for window in dealt) <= capacity:
            break
        windows += 1 + windows // ADDED
    if windows:
        dealt.sort(key=lambda window: -sum(left[i] for i in window))
        spare = [i for window in dealt[full:] for i in window]
        for window in dealt[:full]:
            pieces = [cut(i, capacity) for i in window]
            room = capacity - sum(length for *_, length in pieces)
            while room and spare:
                pieces.append(cut(spare[-1], room))
                room -= pieces[-1][2]
                if not left[spare[-1]]:
                    spare.pop()
            if pieces:
                sequences.append(pieces)
    return sequences, windows


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode, sequence = encoder(tokenizer).ids, TaskContext.get().partitionId() << 40
    end = np.array([end_id], "<u4")
    waiting: list[tuple] = []  # id, start, tokens of the end, tokens of the document
    rows: list[tuple] = []

    def place(pieces: list[tuple]) -> None:
        nonlocal sequence
        offset, length = 0, sum(ids.size for _, _, ids, _ in pieces)
        padding = 0 if length & length - 1 == 0 else capacity - length
        for doc, start, ids, tokens in pieces:
            rows.append((doc, start, ids.size, zlib.crc32(ids.tobytes()), tokens, sequence, offset, padding))
            offset += ids.size
        sequence += 1

    def balance() -> None:
        for pieces in plan([w[2].size for w in waiting], capacity)[0]:
            place([(waiting[i][0], waiting[i][1] + start, waiting[i][2][start:start + length], waiting[i][3])
                   for i, start, length in pieces])
        waiting.clear()

    def out() -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

    for batch in slices(batches):
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.concatenate([encode(text), end])
            full = ids.size - ids.size % capacity
            for start in range(0, full, capacity):
                place([(doc, start, ids[start:start + capacity], ids.size)])
            if full < ids.size:
                waiting.append((doc, full, ids[full:].copy(), ids.size))
            if len(waiting) == 2 * GROUP:  # the last group, too, has GROUP ends or more
                later = waiting[GROUP:]
                del waiting[GROUP:]
                balance()
                waiting.extend(later)
        if rows:
            yield out()
    balance()
    if rows:
        yield out()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row for each piece.

    ``tokenizer`` is the text of a tokenizer's JSON file. Every document is followed by
    ``end_id``; a null or empty text is that id alone. A piece is ``length`` ids of
    ``doc_id`` from ``start`` on, at ``offset`` in ``sequence_id``; ``padding`` is that of
    its sequence, which is none at a power of two. Sequences are formed within a task, so no text is
    shuffled. Repeated rows are packed as often as they come, a null id stays null,
    and other columns are ignored. An empty table gives no rows.
    """
    return texts(docs, id_col, text_col).mapInArrow(
        partial(_pack, tokenizer=tokenizer, end_id=end_id, capacity=capacity), PIECES)
