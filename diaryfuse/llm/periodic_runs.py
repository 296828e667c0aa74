"""Runs of words that repeat with a period, such as a phrase said over and over.

A run's last two periods are a square, the same words twice, that the next word does not
continue. In an array of sorted suffixes these squares are found without a tree: all suffixes
that share their first ``d`` words lie side by side, and a square of period ``d`` is two of them
that start ``d`` words apart and differ after ``d`` words. For each such interval only the
suffixes on its smaller side are looked at. A square turned leftwards, as far as the words
agree, gives the whole run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from diaryfuse.llm.hashing import hash_windows, mix
from diaryfuse.llm.tables import slices, texts

words_of = re.compile(r"[^\x20\x09-\x0D]+").findall
#: Suffixes that are looked at in one step.
_STEP = 1 << 21


def _classes(codes: np.ndarray) -> list[np.ndarray]:
    """For widths 1, 2, 4, ...: a number for each position, equal where that many codes are equal.

    In the last one all numbers differ: it is the order of the suffixes. ``codes`` must end in one that comes once.
    """
    _, first, counts = np.unique(codes, return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - counts)[first]  # suffixes that are smaller
    found, width, open_ = [rank], 1, np.flatnonzero(counts[first] > 1)
    while open_.size:
        old, then = rank[open_], rank[open_ + width]
        order = np.lexsort((then, old))
        open_, old, then = open_[order], old[order], then[order]
        at = np.arange(open_.size)
        new_old = np.append(True, old[1:] != old[:-1])
        new = new_old | np.append(True, then[1:] != then[:-1])
        start = np.maximum.accumulate(np.where(new, at, 0))
        rank = rank.copy()
        rank[open_] = old + start - np.maximum.accumulate(np.where(new_old, at, 0))
        found.append(rank)
        alone = new & np.append(new[1:], True)
        open_, width = open_[~alone], 2 * width
    return found


def _agree(classes: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many codes from ``a`` and ``b`` on are equal; with ``back``, how many before them."""
    a, b, length = a.copy(), b.copy(), np.zeros(a.size, np.int64)
    for power in reversed(range(len(classes) - 1)):
        width, rank = 1 << power, classes[power]
        if back:
            fits = np.minimum(a, b) >= width
            equal = fits & (rank[np.where(fits, a - width, 0)] == rank[np.where(fits, b - width, 0)])
        else:
            fits = np.maximum(a, b) < rank.size
            equal = fits & (rank[np.where(fits, a, 0)] == rank[np.where(fits, b, 0)])
        step = np.where(equal, width, 0)
        a, b, length = (a - step, b - step, length + step) if back else (a + step, b + step, length + step)
    return length


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where ``shared`` is above 0, with the first and the end of the suffixes that share as much around each.

    ``shared[m]`` is what the suffixes ``m - 1`` and ``m`` share. Of equal places in an interval, the first has all of it.
    """
    places = np.flatnonzero(shared > 0)
    first, end, waiting, before, begin = [0] * places.size, [0] * places.size, [], -1, 0
    for k, (place, depth) in enumerate(zip(places.tolist(), shared[places].tolist())):
        if place != before + 1:
            for j, *_ in waiting:
                end[j] = before + 1
            waiting, begin = [], place - 1
        while waiting and waiting[-1][1] > depth:
            end[waiting.pop()[0]] = place
        first[k] = waiting[-1][2] if waiting else begin
        waiting.append((k, depth, place))
        before = place
    for j, *_ in waiting:
        end[j] = before + 1
    return places, np.array(first, np.int64), np.array(end, np.int64)


def _squares(classes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word does not continue."""
    rank = classes[-1]
    suffixes = np.empty_like(rank)
    suffixes[rank] = np.arange(rank.size)
    shared = np.append(0, _agree(classes, suffixes[:-1], suffixes[1:]))
    places, first, end = _intervals(shared)
    left = places - first <= end - places
    low, high = np.where(left, first, places), np.where(left, places, end)  # the smaller side
    other_low, other_high = np.where(left, places, first), np.where(left, end, places)
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    total = np.cumsum(high - low)
    for cut in np.split(np.arange(places.size), np.searchsorted(total, np.arange(_STEP, total[-1] if total.size else 0, _STEP))):
        count = (high - low)[cut]
        which = np.repeat(cut, count)
        at = suffixes[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]]
        period = shared[places[which]]
        for begin, partner in ((at, at + period), (at - period, at - period)):
            inside = (partner >= 0) & (partner < rank.size)
            where = rank[np.where(inside, partner, 0)]
            hit = inside & (where >= other_low[which]) & (where < other_high[which])
            starts.append(begin[hit]), periods.append(period[hit])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(codes: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Rows ``start, length, period`` of the runs in ``codes``, by start, then period.

    A run is a stretch whose smallest period is ``period``, at least twice as long as that and at least
    ``shortest``, which neither neighbour continues. ``codes`` must end in one that comes once.
    """
    classes = _classes(codes)
    start, period = _squares(classes)
    end = start + 2 * period
    start = start - _agree(classes, start, start + period, back=True)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:start.size]  # the others are multiples of it
    rows = np.stack([start, end - start, period], axis=1)[smallest & (end - start >= shortest)]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _found(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = [words_of(text) for text in batch.column("text").to_pylist()]
        codes, used = [], 0
        for own in words:  # no two texts share a code, and each ends in one that comes once
            known: dict[str, int] = {}
            coded = np.fromiter((known.setdefault(w, len(known)) for w in own), np.int64, len(own))
            codes.append(np.append(coded, len(known)) + used)
            used += len(known) + 1
        runs = [[] for _ in words]
        # In a run, half of its shortest length comes again one period on; most texts have nothing of the kind.
        begin = np.cumsum([0] + [c.size for c in codes])
        windows = hash_windows(mix(np.concatenate([*codes, np.empty(0, np.int64)]).view(np.uint64)), (shortest + 1) // 2)
        order = np.argsort(windows, kind="stable")
        again = order[1:][windows[order[1:]] == windows[order[:-1]]]
        busy = np.unique(np.searchsorted(begin, again, side="right") - 1)
        if busy.size:
            begin = np.cumsum([0] + [codes[k].size for k in busy])
            rows = find_runs(np.concatenate([codes[k] for k in busy]), shortest)
            of = np.searchsorted(begin, rows[:, 0], side="right") - 1
            rows[:, 0] -= begin[of]
            for k, row in zip(busy[of].tolist(), rows.tolist()):
                runs[k].append(dict(zip(("start", "length", "period"), row)))
        kept = []
        for own, found in zip(words, runs):
            if found:
                change = np.zeros(len(own) + 1, np.int64)
                for run in found:
                    change[run["start"] + run["period"]] += 1
                    change[run["start"] + run["length"]] -= 1
                own = [word for word, depth in zip(own, np.cumsum(change).tolist()) if not depth]
            kept.append(" ".join(own))
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(map(len, words), pa.int64()), pa.array(runs, kind), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "runs", "text"])


def collapse_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12) -> DataFrame:
    """The periodic runs of each text, and the text with one period left of each.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (see :func:`find_runs`; word numbers
    from 0) and ``text``, the words that are left, with one space between them. A word goes if any run has it after its first
    period. Words are parted by ASCII white space; a null text has none. Ids are passed on, null and repeated ones too;
    other columns are ignored. Texts never share words, so no shuffle is needed; a long text takes about 200 bytes a word.
    """
    return texts(docs, id_col, text_col).mapInArrow(
        partial(_found, shortest=shortest), "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
