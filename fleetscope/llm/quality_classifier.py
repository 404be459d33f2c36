"""Text quality by positive-unlabelled learning.

Trusted good texts are the positives; unlabelled texts are a mixture of good
and bad. With the share of good texts in that mixture (the class prior), the
risk on bad texts can be written without seeing one: the risk of calling
unlabelled texts bad, less the part that good ones among them cause. That
difference must not fall below zero, or the model would overfit; the
non-negative estimator steps back whenever it does.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.shared import text_slices
from fleetscope.llm.words import word_hashes

_CLASSES = 10


def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: small letter, capital, digit, space, line break,
    stops, quotes and brackets, other signs, and two kinds of bytes beyond ASCII."""
    out = np.full(256, 7, dtype=np.int64)
    for k, chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:?", "'\"()-")):
        out[[ord(c) for c in chars]] = k
    out[0x80:0xC0], out[0xC0:] = 8, 9
    return out


_CLASS = _byte_classes()


def features(column: pa.Array) -> np.ndarray:
    """One row per text: shares of neighbouring character classes, how much
    neighbouring and all words repeat, word length and text length."""
    rows = []
    for _, data, offsets in text_slices(column):
        count = len(offsets) - 1
        text = np.repeat(np.arange(count), np.diff(offsets))
        kind = _CLASS[data]
        pairs = (text[1:] * _CLASSES + kind[:-1]) * _CLASSES + kind[1:]
        table = np.bincount(pairs[text[1:] == text[:-1]], minlength=count * _CLASSES ** 2).reshape(count, -1)
        words, first = word_hashes(data, offsets)
        more = np.zeros((count, 5))
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            own, n = words[a:b], max(b - a, 1)
            size = int(offsets[i + 1] - offsets[i])
            twice = (own[1:] == own[:-1]).sum() / n
            more[i] = twice, min(1.0, 20 * twice), 1 - len(np.unique(own)) / n, size / n / 10, np.log1p(size) / 10
        rows.append(np.hstack([np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1)), more]))
    return np.vstack(rows) if rows else np.zeros((0, _CLASSES ** 2 + 5))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
        decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Minimise the non-negative unbiased risk of a logistic model by Adam.

    Returns mean and scale of the features, weights and intercept.
    """
    mean, scale = mixed.mean(axis=0), mixed.std(axis=0) + 1e-3
    good, mixed = (np.hstack([(x - mean) / scale, np.ones((len(x), 1))]).astype(np.float32) for x in (good, mixed))
    weights, first, second = (np.zeros(good.shape[1]) for _ in range(3))

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    for step in range(1, steps + 1):
        at_good, at_mixed = good @ weights, mixed @ weights
        bad_risk = np.logaddexp(0, at_mixed).mean() - prior * np.logaddexp(0, at_good).mean()
        toward_good = -prior * good.T @ sigmoid(-at_good) / len(good)
        toward_bad = mixed.T @ sigmoid(at_mixed) / len(mixed) - prior * good.T @ sigmoid(at_good) / len(good)
        slope = toward_good + toward_bad if bad_risk >= 0 else -toward_bad
        slope = slope + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return mean, scale, weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 10_000) -> Callable[[Column], Column]:
    """Learn to score texts from ``docs (doc_id, text)`` and ``labels (doc_id, quality)``.

    Texts labelled 1 are the positives; the unlabelled set is drawn from
    documents without a usable label, or from all where each has one. The class
    prior is the share of 1 among all labels. Labels of other documents than
    ``docs`` count for nothing. The model is fitted on about ``most_texts`` texts
    of each kind at most, drawn by a hash of ``doc_id``; the prior counts all labels.
    Returns a column function from a text to its score from 0 to 1; null and
    empty texts get the score of an empty text. Its attribute ``learned`` is false
    if no document has a positive label; every text then scores 0.5.
    """
    labels = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    good, known = labels.agg(F.sum("quality"), F.count("*")).first()
    if not good:
        return _scorer(None)
    total = docs.select("doc_id").distinct().count()
    prior = good / known

    def drawn(name: str, size: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most_texts / max(size, 1)))

    texts = docs.select("doc_id", F.col("text").cast("string"))
    positives = texts.filter(drawn("good", good)).join(labels.filter("quality = 1").filter(drawn("good", good)), "doc_id", "left_semi")
    if total > known:
        unlabelled = texts.filter(drawn("mixed", total - known)).join(labels, "doc_id", "left_anti")
    else:
        unlabelled = texts.filter(drawn("mixed", total))

    def describe(batches):
        for batch in batches:
            found = features(batch.column(0))
            ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel().astype(np.float32)))], names=["x"])

    sets = [t.select("text").mapInArrow(describe, "x array<float>").toArrow().column("x") for t in (positives, unlabelled)]
    sets = [x.combine_chunks().flatten().to_numpy().reshape(len(x), -1) if len(x) else [] for x in sets]
    return _scorer(fit(*sets, prior) if all(map(len, sets)) else None)


def _scorer(model: tuple | None) -> Callable[[Column], Column]:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(texts), 0.5))
        mean, scale, weights, intercept = model
        return pa.array(1 / (1 + np.exp(-np.clip((features(texts) - mean) / scale @ weights + intercept, -30, 30))))
    score.learned = model is not None
    return score
