"""Hard negatives against a brute-force search."""

import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm import hard_negatives as module
from fleetscope.llm.hard_negatives import hard_negatives, hilbert_index

VECTORS = "vec_id long, embedding array<float>, label int, place string, group int"


def brute(rows, every, scale=256):
    rows = {(i, label, tuple(np.floor(np.asarray(x, dtype=np.float32).astype(float) * scale).astype(int))) for i, x, label, *_ in rows
            if label is not None and x is not None and all(v is not None and np.isfinite(v) for v in x)}
    rows, found = sorted(rows), []
    for i, label, x in rows:
        if i % every:
            continue
        scored = sorted((-int(np.dot(x, y)), j, other) for j, other, y in rows)
        for s, p, _ in [r for r in scored if r[2] == label and r[1] != i][:5]:
            inside = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            found += [(i, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(inside)]
    return sorted(found)


def test_curve_visits_each_cell_once_in_steps_of_one():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = hilbert_index(cells, 2)
    assert sorted(place) == list(range(64))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_negatives_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 12))
    points = [centres[k % 6] + draw.normal(size=12) * 0.7 for k in range(700)]
    rows = [(k, [float(v) for v in p / np.linalg.norm(p)], int(draw.integers(4)), "x", 1) for k, p in enumerate(points)]
    same = [0.25] * 12
    rows += [(1000 + k, same, k % 2, "x", 1) for k in range(40)] + rows[:30] + [rows[20]] * 50
    rows += [(2000, None, 1, "x", 1), (2010, same, None, "x", 1), (2020, [None] * 12, 1, "x", 1),
             (2030, [float("nan")] * 12, 1, "x", 1), (2040, [0.0] * 12, 1, "x", 1), (2050, [0.1], 99, "x", 1)]
    frame = spark.createDataFrame(rows, VECTORS)
    monkeypatch.setattr(module, "GROUP", 16)
    monkeypatch.setattr(module, "BLOCK", 64)
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0)
    padded = [(i, x + [0.0] * (12 - len(x)) if x else x, *rest) for i, x, *rest in rows]
    assert sorted(map(tuple, found.collect())) == brute(padded, 10)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
