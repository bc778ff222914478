"""Score documents for quality with a conditional random field over their lines.

Every line is labelled good or bad from its own shape and that of its neighbours;
labels of adjacent lines depend on each other.  The forward-backward algorithm gives
each line's probability of being good, and a document's quality is the mean over its
lines, weighted by their length.

Only documents are labelled, so training starts with every line taking its document's label;
lines of bad documents that then look like the good ones are relabelled, and the model is
trained again.

Defined cases: a null text is an empty text; an empty text is one empty line, scored like
any other; with labels of one kind only, every document scores that label.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.llm.labelled import training_texts
from parity.llm.shared import map_rows

TRAINING_DOCUMENTS = (1000, 4000)  # bad and good ones at most
KEEP_FROM = 0.3
_ORDINARY = bytes(range(128, 256)) + b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \t\r.,;:!?'\"-()"
_NOT_DIGITS = bytes(i for i in range(256) if not 48 <= i <= 57)
#: Bounds of the classes of each measure: words, repeats of the word before, variety of words,
#: share of symbols, share of digits, word length.
BOUNDS = ((1, 3, 8, 20, 60, 150, 400), (0.01, 0.05, 0.2, 0.5), (0.3, 0.5, 0.65, 0.75, 0.85, 0.95, 0.999),
          (0.002, 0.01, 0.03, 0.08, 0.15, 0.3), (0.01, 0.05, 0.2, 0.5), (2, 3, 4, 5, 6, 8, 11, 16))
_PARTS = np.cumsum([0] + [len(b) + 1 for b in BOUNDS])
WIDTH = int(_PARTS[-1])
_STRETCH = 50  # lines; training cuts longer documents into stretches


def line_measures(text: str | None) -> list[tuple[float, ...]]:
    """Measures of every line, in the order of ``BOUNDS``, then its length."""
    rows = []
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        n, size = len(words), len(line)
        rows.append((n, sum(map(eq, words, words[1:])) / n, np.log1p(len(set(words))) / np.log1p(n),
                     len(line.translate(None, _ORDINARY)) / size, len(line.translate(None, _NOT_DIGITS)) / size,
                     (size - n + 1) / n, size + 1) if n else (0, 0, 1, 0, 0, 0, 1))
    return rows


def classes(measures: np.ndarray) -> np.ndarray:
    """The class of each measure as a column number of the weight table."""
    return np.stack([np.searchsorted(b, measures[:, i], side="right") + _PARTS[i] for i, b in enumerate(BOUNDS)], axis=1)


class LineField:
    """A two-state linear-chain conditional random field.

    ``weights`` holds the evidence for "good" of each class, for the line itself, the one before
    and the one after (the last row of each stands for "no such line"); ``links`` the
    2 x 2 weights of adjacent labels.
    """

    def __init__(self):
        self.weights = np.zeros((3, WIDTH + 1))
        self.links = np.zeros((2, 2))

    @staticmethod
    def neighbours(columns: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        none = np.full_like(columns[:1], WIDTH)
        before, after = np.concatenate([none, columns[:-1]]), np.concatenate([columns[1:], none])
        before[first] = WIDTH
        after[first[1:] - 1] = WIDTH
        return [columns, before, after]

    def marginals(self, views: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected label pairs, of documents laid end to end."""
        good = np.clip(sum(w[v].sum(axis=1) for w, v in zip(self.weights, views)), -30, 30)
        evidence = np.stack([1 / (1 + np.exp(good)), 1 / (1 + np.exp(-good))], axis=1)
        link = np.exp(self.links)
        start = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        start, left = start[order], sizes[order]
        forward, backward = np.empty_like(evidence), np.ones_like(evidence)
        active = [np.searchsorted(-left, -t, side="left") for t in range(int(left[0]) + 1)]  # longer than t
        for t in range(int(left[0])):
            at = start[:active[t]] + t
            f = evidence[at] * (forward[at - 1] @ link if t else 1)
            forward[at] = f / f.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(int(left[0]) - 1, 0, -1):
            at = start[:active[t]] + t
            ahead = evidence[at] * backward[at]
            both = forward[at - 1][:, :, None] * link * ahead[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = ahead @ link.T
            backward[at - 1] = b / b.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def fit(self, columns: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rounds: int = 80) -> None:
        """Maximise the likelihood of the line labels by Adam steps, with a small penalty on weights."""
        first = np.cumsum(sizes) - sizes
        views = self.neighbours(columns, first)
        inner = np.ones(len(labels), bool)
        inner[first] = False
        at = np.flatnonzero(inner)
        seen = np.bincount(labels[at - 1] * 2 + labels[at], minlength=4).reshape(2, 2).astype(float)
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.weights, self.links)]
        for step in range(1, rounds + 1):
            p, pairs = self.marginals(views, sizes)
            push = np.stack([np.bincount(v.ravel(), np.repeat(labels - p, v.shape[1]), WIDTH + 1) for v in views])
            for value, gradient, (m, s) in zip((self.weights, self.links), (push, seen - pairs), state):
                g = gradient / len(labels) - 1e-4 * value
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                value += 0.15 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def score(self, texts: list[list[tuple[float, ...]]]) -> np.ndarray:
        """The quality of documents given by their line measures."""
        sizes = np.array([len(t) for t in texts])
        measures = np.array([line for t in texts for line in t], dtype=float)
        first = np.cumsum(sizes) - sizes
        p, _ = self.marginals(self.neighbours(classes(measures), first), sizes)
        weight = measures[:, -1]
        return np.add.reduceat(p * weight, first) / np.add.reduceat(weight, first)


def train(documents: list[tuple[int, list[tuple[float, ...]]]]) -> LineField | float:
    """Fit to ``(label, line measures)`` of documents; with one kind of label, that label is the score."""
    labels = {label for label, _ in documents}
    if len(labels) < 2:
        return float(next(iter(labels), 1))
    stretches = [(label, lines[i:i + _STRETCH]) for label, lines in documents for i in range(0, len(lines), _STRETCH)]
    sizes = np.array([len(lines) for _, lines in stretches])
    columns = classes(np.array([line for _, lines in stretches for line in lines], dtype=float))
    given = np.repeat([label for label, _ in stretches], sizes)
    field = LineField()
    field.fit(columns, sizes, given)
    p, _ = field.marginals(field.neighbours(columns, np.cumsum(sizes) - sizes), sizes)
    refined = LineField()
    refined.fit(columns, sizes, np.where((given == 0) & (p > 0.5), 1, given))
    return refined


def quality_model(documents: DataFrame, labels: DataFrame, allowed: Column) -> LineField | float:
    """Learn from ``labels`` (``doc_id, quality``) of the documents that ``allowed`` admits."""
    sample = training_texts(documents, labels, "quality", allowed, TRAINING_DOCUMENTS)

    def make():
        return lambda ids, texts, label: [ids, label, [[v for line in line_measures(t) for v in line] for t in texts]]
    rows = map_rows(sample.select("doc_id", "text", "label"), make,
                    "doc_id long, label int, measures array<double>").orderBy("doc_id").collect()
    width = len(BOUNDS) + 1
    return train([(r["label"], [tuple(r["measures"][i:i + width]) for i in range(0, len(r["measures"]), width)])
                  for r in rows])


def quality_score(model: LineField | float, text: Column) -> Column:
    """The quality from 0 to 1 of a text column."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if isinstance(model, float):
            return pd.Series([model] * len(texts), dtype="float64")
        parts = [texts.iloc[i:i + 500] for i in range(0, len(texts), 500)]
        return pd.Series(np.concatenate([model.score([line_measures(t) for t in p]) for p in parts] or [np.zeros(0)]))
    return score(text)


def drop_low_quality(documents: DataFrame, labels: DataFrame, allowed: Column) -> DataFrame:
    """``documents`` that score at least ``KEEP_FROM``."""
    return documents.filter(quality_score(quality_model(documents, labels, allowed), F.col("text")) >= KEEP_FROM)
