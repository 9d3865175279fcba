"""Hard negatives against scoring every row, on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from uptake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows, positives=5, negatives=5):
    good = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, _ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    anchors = {}
    for i, v, label in sorted(good, key=lambda r: (r[0], r[2], r[1])):
        if i % 10 == 0:
            anchors.setdefault(i, (v, label))
    out = []
    for a, (v, label) in anchors.items():
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, w, other in good)
        for minus, p, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            fits = [s for s in scored if s[2] != label and 80 * -minus <= 100 * -s[0] <= 100 * -minus][:negatives]
            out += [(a, p, rank, n, -minus, -score) for rank, (score, n, _) in enumerate(fits, 1)]
    return out


def made_up_vectors():
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(4, 12))
    rows = []
    for i in range(400):
        v = centres[i % 4] + pick.normal(size=12) * 0.7
        rows.append((i, [float(x) for x in v / np.linalg.norm(v)], int(pick.integers(0, 4)) if i % 5 == 0 else i % 4, "x"))
    same = rows[7][1]
    rows += [(1000 + i, same, i % 2, "x") for i in range(40)]  # one vector on many rows: ties
    rows += [(500, None, 1, "x"), (510, [None] * 12, 1, "x"), (520, [float("nan")] * 12, 1, "x"), (530, [float("inf")] * 12, 2, "x")]
    rows += [(540, same, None, "x"), (None, same, 1, "x"), (550, [0.0] * 12, 1, "x"), (560, [0.5], 1, "x"), (570, [], 3, "x")]
    return rows + rows[20:30]


@pytest.mark.parametrize("anchors", [4096, 7])
def test_negatives_equal_brute_force(spark, monkeypatch, anchors):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    got = out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows))


def test_bounds_save_scores(monkeypatch):
    """Similar anchors need few scores beyond those of the tree's root."""
    pick = np.random.default_rng(0)
    centre = pick.normal(size=32) * 100
    anchors = np.floor(centre + pick.normal(size=(50, 32)))
    rows = np.floor(pick.normal(size=(2000, 32)) * 100)
    scored = []
    plain = hard_negatives.exact_scores
    monkeypatch.setattr(hard_negatives, "exact_scores", lambda r, a: scored.append(len(r)) or plain(r, a))
    windows = [[hard_negatives.Best(5)] for _ in anchors]
    hard_negatives.search(rows, np.arange(2000), lambda a: np.ones(2000, dtype=bool), anchors, hard_negatives.spanning_tree(anchors), windows)
    for anchor, (window,) in zip(anchors, windows, strict=True):
        assert window.scores.tolist() == sorted((rows @ anchor).astype(int).tolist(), reverse=True)[:5]
    assert sum(scored) < 0.3 * 50 * 2000


def test_large_components_score_exactly():
    rows, anchor = np.array([[float(1 << 30), 3.0]]), np.array([float(1 << 30), 1.0])
    assert hard_negatives.exact_scores(rows, anchor)[0] == (1 << 60) + 3


def test_nothing_without_anchors(spark):
    df = spark.createDataFrame(made_up_vectors()[1:5], SCHEMA)
    assert hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
