"""Hard negatives against a loop over all pairs, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from carelake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v int"


def _expected(rows, every, k, n):
    seen = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = label, [math.floor(256 * x) for x in v]
            seen[i] = min(row, seen.get(i, row))
    out = set()
    for a, (label, v) in seen.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in seen.items()
                        if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scores if s[2] == label][:k]:
            far = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:n]
            out |= {(a, i, r, s[1], -p, -s[0]) for r, s in enumerate(far, 1)}
    return out


def _rows(dims, size, spread):
    """Vectors around a few centres, some equal, and rows that must not take part."""
    pick = random.Random(dims)
    centres = [[pick.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    rows = [(i, [c + pick.gauss(0, spread) for c in centres[i % 6]], i % 6 if pick.random() < 0.8 else 1) for i in range(size)]
    rows += [(i + size, rows[7][1], i % 3) for i in range(40)]
    bad = [None, [None] * dims, [math.nan] * dims, [math.inf] * dims, [0.5] * (dims + 1), [-x for x in rows[0][1]], [0.0] * dims]
    rows += [(10_000 + 10 * i, v, 2) for i, v in enumerate(bad)]
    return [*rows, (0, rows[1][1], 5), (None, rows[1][1], 1), (20_000, rows[1][1], None), rows[3]]


@pytest.mark.parametrize("dims,size,spread", [(1, 90, 0.1), (3, 900, 0.3), (24, 500, 0.5)])
def test_hard_negatives(spark, monkeypatch, dims, size, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rows = spark.createDataFrame([(*r, "x", 1) for r in _rows(dims, size, spread)], SCHEMA)
    got = hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    wanted = _expected([(r["vec_id"], r["embedding"], r["label"]) for r in rows.collect()], 10, 3, 4)
    assert wanted and {tuple(r) for r in got} == wanted and len(got) == len(wanted)


def test_clustered_vectors_are_not_all_read():
    """With few components the bound falls below the window before the lists end."""
    import numpy as np
    import pyarrow as pa

    pick = np.random.default_rng(1)
    values = pick.integers(-100, 100, (5000, 2))
    block = hard_negatives._Block(pa.table({"id": np.arange(5000), "label": np.zeros(5000, int), "v": list(values)}), 2)
    read = []
    block.read, whole = lambda a, d: read.append(d) or whole(a, d), block.read
    anchor = np.array([50.0, -30.0])
    [(ids, scores)] = block.best(anchor, block.bounds(anchor[None])[0], np.ones(5000, bool), [(0, 10**9)], 5)
    assert list(scores) == sorted(values @ anchor, reverse=True)[:5]
    assert max(read) < 1000


def test_empty_table(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0).count() == 0
