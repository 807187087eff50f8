"""Hard negatives against a plain search over all vectors. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludora.llm import hard_negatives
from ludora.llm.hard_negatives import HyperplaneTree, Search, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, part string"


def plain_negatives(rows, is_anchor):
    points = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    out = set()
    for a in filter(is_anchor, points):
        ranked = sorted((-int(points[a] @ p), i) for i, p in points.items() if i != a)
        for s, p in [(s, i) for s, i in ranked if labels[i] == labels[a]][:5]:
            fit = [(n, i) for n, i in ranked if labels[i] != labels[a] and 80 * -s <= 100 * -n <= 100 * -s]
            out |= {(a, p, k, i, -s, -n) for k, (n, i) in enumerate(fit[:5], 1)}
    return out


@pytest.fixture
def small_nodes(monkeypatch):
    """Trees of several levels and several parts for a few hundred rows."""
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 40)


def test_equals_the_search_over_all(spark, small_nodes):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    points = centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 8)) / 6
    points[50:120] = points[50]  # many copies of one vector
    rows = [(i, (v / np.linalg.norm(v)).tolist(), int(rng.integers(0, 3))) for i, v in enumerate(points)]
    rows.append((1000, rows[0][1], 9))  # the only one of its label
    odd = [
        (2000, None, 1), (2001, rows[1][1], None), (2002, [float("nan")] * 8, 1), (None, rows[1][1], 1),
        (2003, [float("inf")] + [0.0] * 7, 1), (2004, [None] + [0.0] * 7, 1), rows[3],
    ]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA).repartition(4)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = plain_negatives(rows, lambda i: i % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(expected) > 300 and len(got) == len(expected) and set(got) == expected


def test_tree_passes_over_far_subtrees():
    rng = np.random.default_rng(8)
    centres = 100 * rng.normal(size=(12, 16))
    points = np.floor(np.repeat(centres, 700, axis=0) + rng.normal(size=(8400, 16)))
    ids, labels = np.arange(8400), np.zeros(8400, dtype=np.int64)
    tree = HyperplaneTree(ids, labels, points)
    scored = []

    class Counted(Search):
        def score(self, who, ids, *rest):
            scored.append(len(who) * len(ids))
            super().score(who, ids, *rest)

    own = points[::700]
    top = (own @ points.T).max(axis=1)
    search = Counted(ids[::700], labels[::700], own, 99 * top[:, None], top[:, None], True, 5)
    tree.search(search)
    assert sum(scored) < 12 * 8400 / 3
    for a, (scores, found) in enumerate(zip(search.scores[:, 0], search.found[:, 0], strict=True)):
        want = sorted((-s, i) for i, s in enumerate(own[a] @ points.T) if i != 700 * a and 100 * s >= 99 * top[a])[:5]
        assert [(-s, i) for s, i in zip(scores, found, strict=True) if s > -np.inf] == want


def test_short_vectors_and_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    rows = [(1, [1.0, 0.5], 0, ""), (2, [1.0], 0, ""), (3, [0.9], 1, ""), (4, [], 1, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 65536, 58880)]
