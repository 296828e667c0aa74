"""Document quality from pairwise preferences (a Bradley-Terry model).

A document labelled good is preferred to one labelled bad. The chance of a
preference is the logistic function of the difference of two scores, and a score is a
weighted sum of a text's features, so the weights come from logistic loss on feature
differences, over all pairs of a good and a bad document. Documents below a quantile of the
scores are rejected.

No pairs are listed. A pair's part of the loss depends on its two scores only, so the documents are
summed by score, in narrow steps, and the pairs of two steps count together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from diaryfuse.llm.tables import slices, texts, written

#: Steps that scores are summed in while the model is fitted; scores beyond them count in the outer ones.
STEP, STEPS = 0.1, 512
#: Score from which a document is accepted.
ACCEPTED = 0.3

_UPPER, _LOWER, _DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58))
_SPACES, _STOPS, _BEYOND_ASCII = b" \t\n\r\x0b\x0c", b".,;:?'\"-()", bytes(range(128, 256))
_CLASSES = (_UPPER, _LOWER, _DIGITS, _SPACES, _STOPS, _BEYOND_ASCII)


def features(text: str) -> list[float]:
    """Length, characters by class, repetition and layout of a text; all finite, also for an empty one."""
    data = text.encode()
    words, lines = data.split(), data.split(b"\n")
    size, count = max(1, len(data)), max(1, len(words))
    shares = [1 - len(data.translate(None, kind)) / size for kind in _CLASSES]
    distinct, length = len(set(words)), np.log1p(len(words))
    return [length, *shares, 1 - sum(shares), len(data) / count, distinct / count, np.log1p(distinct) - length,
            sum(map(eq, words, words[1:])) / count, sum(map(eq, words, words[2:])) / count,
            len(set(lines)) / len(lines), np.log1p(len(lines)) - length,
            sum(len(w) == 1 for w in words) / count]


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features and their squares; ``cut`` is the raw score of the rejection quantile."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self._expanded(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; a raw score at the cut gets ``ACCEPTED``."""
        shifted = self.raw(rows) - self.cut + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))

    def _expanded(self, rows: np.ndarray) -> np.ndarray:
        unit = np.clip((rows - self.mean) / self.scale, -6, 6)
        return np.hstack([unit, unit ** 2])


def fit(rows: np.ndarray, good: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> QualityModel:
    """Fit on feature ``rows``; the cut rejects as large a share as is labelled bad."""
    model, n_bad, count = _fit(lambda part: part(rows, good) if good.size else None, ridge, steps)
    return replace(model, cut=float(np.quantile(model.raw(rows), n_bad / count))) if 0 < n_bad < count else model


def _fit(total: Callable[[Callable], np.ndarray | None], ridge: float, steps: int) -> tuple[QualityModel, float, float]:
    """A model without a cut, by Newton's method, and the numbers of bad and of all rows.

    ``total`` sums a function of features and labels over all rows. Without both labels there is
    no preference: the weights are 0 and every text is accepted.
    """
    sums = total(lambda rows, good: np.array([len(good), good.sum(), *rows.sum(axis=0)]))
    if sums is None or sums[1] in (0, sums[0]):
        width = len(features("")) if sums is None else len(sums) - 2
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width)), 0, 0
    count, n_good, mean = sums[0], sums[1], sums[2:] / sums[0]
    scale = np.sqrt(total(lambda rows, good: ((rows - mean) ** 2).sum(axis=0)) / count) + 1e-6
    pairs, width = n_good * (count - n_good), 2 * len(mean)
    model = QualityModel(mean, scale, np.zeros(width))
    for _ in range(steps):
        (n_bad_at, bad_score, bad), (n_good_at, good_score, better) = (
            (side[:, 0], side[:, 1] / np.maximum(side[:, 0], 1), side[:, 2:])
            for side in total(partial(_by_score, model)).reshape(2, STEPS, -1))
        lost = 1 / (1 + np.exp(np.clip(good_score[:, None] - bad_score, -30, 30)))  # by score of the good and the bad one
        curved = lost * (1 - lost)
        slope = (better.T @ (lost @ n_bad_at) - bad.T @ (n_good_at @ lost)) / pairs - ridge * model.weights
        own = total(partial(_squares, model, np.concatenate([n_good_at @ curved, curved @ n_bad_at]))).reshape(width, width)
        mixed = better.T @ curved @ bad
        step = np.linalg.solve((own - mixed - mixed.T) / pairs + ridge * np.eye(width), slope)
        size = np.linalg.norm(step)
        model = replace(model, weights=model.weights + step * min(1, 5 / max(size, 1e-9)))
        if size < 1e-3:
            break
    return model, count - n_good, count


def _steps(model: QualityModel, rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expanded features, scores and the step that each score falls in; the good rows' steps follow the bad ones'."""
    expanded = model._expanded(rows)
    scores = expanded @ model.weights
    return expanded, scores, np.clip(scores / STEP + STEPS / 2, 0, STEPS - 1).astype(int) + STEPS * good


def _by_score(model: QualityModel, rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Number of rows and sums of scores and features for each step."""
    expanded, scores, place = _steps(model, rows, good)
    columns = [np.ones(len(rows)), scores, *expanded.T]
    return np.stack([np.bincount(place, column, 2 * STEPS) for column in columns], axis=1).ravel()


def _squares(model: QualityModel, weights: np.ndarray, rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Sum of the products of features, weighted by step."""
    expanded, _, place = _steps(model, rows, good)
    return (expanded.T @ (expanded * weights[place][:, None])).ravel()


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", ridge: float = 1e-3, steps: int = 30) -> QualityModel:
    """Fit a model on all labelled documents; rows with a null id or label are left out.

    Their features are written once. Tasks sum them, and only the sums come back.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("id"), (F.col(label_col) > 0).alias("good")))
    found = texts(docs, id_col, text_col).mapInArrow(_features_by_id, "id long, features array<double>")
    rows = written(found.join(known, "id").select("good", "features"), "labelled-features")

    def total(part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
        sums = rows.mapInArrow(partial(_sums, part), "sums array<double>").toPandas()["sums"]
        return np.sum(np.stack(sums), axis=0) if len(sums) else None

    model, n_bad, count = _fit(total, ridge, steps)
    if not 0 < n_bad < count:
        return model
    raw = rows.mapInArrow(partial(_raw_scores, model), "raw double")
    return replace(model, cut=raw.agg(F.percentile_approx("raw", float((n_bad + 0.5) / count), 100_000)).first()[0])


def _features_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [features(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.float64()))], ["id", "features"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(part: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part(_matrix(b), b.column("good").to_numpy(zero_copy_only=False)) for b in batches if b.num_rows)
    held = next(parts, None)
    if held is not None:
        for more in parts:
            held = held + more
        yield pa.RecordBatch.from_pydict({"sums": pa.array([held], pa.list_(pa.float64()))})


def _raw_scores(model: QualityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pydict({"raw": model.raw(_matrix(batch))})


def scorer(model: QualityModel) -> Callable[..., Column]:
    """A function of a text column that gives its score, from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t or "") for t in texts]).reshape(len(texts), -1)))

    return score
