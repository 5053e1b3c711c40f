"""Operators on embeddings against brute-force versions on small odd tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import embedding_dedup, hard_negatives
from salesmart.llm.embedding_dedup import near_duplicate_vectors
from salesmart.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, node long, copies string, row int, positives string"
NAN, INF = float("nan"), float("inf")


def table(spark, rows):
    """``rows`` with columns whose names clash with those that the operators add."""
    return spark.createDataFrame([(*r, 1, "c", 2, "p") for r in rows], SCHEMA).repartition(3)


def made_up_vectors(count=240, width=12):
    """Rows in clusters of near and equal vectors, a crowd of near ones, and odd rows."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, width))
    rows = [(i, int(i % 3), (centres[i % 20] + 0.12 * rng.standard_normal(width)).tolist()) for i in range(count)]
    rows += [(count + i, 1, (centres[0] + 0.08 * rng.standard_normal(width)).tolist()) for i in range(60)]
    rows += [(1000 + i, 2, [0.5, -0.0 if i % 2 else 0.0] + [1.0] * (width - 2)) for i in range(7)]
    odd = [None, [], [0.0] * width, [NAN] * width, [INF] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), [1.0], [1e-30, 2e-30], [1e30] * width]
    rows += [(2000 + i, 2, v) for i, v in enumerate(odd)]
    return rows + [(3000, None, rows[0][2]), (0, *rows[0][1:]), (-5, *rows[0][1:])]


def dense(vector, width=12):
    if vector is None or any(x is None or not np.isfinite(x) for x in vector):
        return None
    return np.array([*np.float32(vector), *[0.0] * (width - len(vector))], float)


def expected_links(rows, threshold):
    vectors = [dense(v) for _, _, v in rows]
    usable = np.array([v is not None and v.any() and r[1] is not None for v, r in zip(vectors, rows, strict=True)])
    units = np.array([v / np.abs(v).max() if ok else np.zeros(12) for v, ok in zip(vectors, usable, strict=True)])
    units[usable] /= np.linalg.norm(units[usable], axis=1)[:, None]
    label = np.array([-1 if r[1] is None else r[1] for r in rows])
    near = (units @ units.T >= threshold) & (label[:, None] == label) & usable[:, None] & usable
    np.fill_diagonal(near, False)
    return near


@pytest.mark.parametrize("crowd", [4096, 20])
def test_near_vectors_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(embedding_dedup, "CROWD", crowd)
    monkeypatch.setattr(embedding_dedup, "MISSED", 1e-9)  # so many tables that no link is missed
    rows = made_up_vectors()
    near = expected_links(rows, 0.93)
    group = embedding_dedup.roots(near)
    ids = np.array([r[0] for r in rows])
    wanted = sorted((r[0], int(n), int(ids[group == g].min())) for r, n, g in zip(rows, near.sum(axis=1), group, strict=True))
    found = near_duplicate_vectors(table(spark, rows)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == wanted
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_links_at_the_threshold_are_seldom_missed(spark):
    rng = np.random.default_rng(8)
    a = rng.standard_normal((1500, 32))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b = rng.standard_normal((1500, 32))
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.931 * a + np.sqrt(1 - 0.931**2) * b / np.linalg.norm(b, axis=1)[:, None]
    rows = [(i, 0, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))]
    found = near_duplicate_vectors(table(spark, rows)).where("n_links = 1").count()
    assert found >= 0.95 * len(rows)


def test_one_row_and_no_rows(spark):
    assert [tuple(r) for r in near_duplicate_vectors(table(spark, [(4, 1, [1.0])])).collect()] == [(4, 0, 4, True)]
    assert near_duplicate_vectors(table(spark, [])).count() == 0
    assert mine_hard_negatives(table(spark, []), F.col("vec_id") >= 0).count() == 0
    assert mine_hard_negatives(table(spark, [(4, 1, [1.0])]), F.col("vec_id") >= 0).count() == 0


def expected_negatives(rows, anchors):
    kept = {}
    for i, label, v in rows:
        if i is not None and label is not None and dense(v) is not None:
            kept[i] = (label, [int(x) for x in np.floor(dense(v) * 256)])
    out = set()
    for a in filter(anchors, kept):
        scored = sorted((-sum(x * y for x, y in zip(kept[a][1], v, strict=True)), i) for i, (_, v) in kept.items() if i != a)
        for p, i in [x for x in scored if kept[x[1]][0] == kept[a][0]][:5]:
            inside = [(n, j) for n, j in scored if kept[j][0] != kept[a][0] and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(inside[:3], 1)}
    return out


@pytest.mark.parametrize("blocks", [None, (7, 40)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[0])
        monkeypatch.setattr(hard_negatives, "MOST_ROWS", blocks[1])
        monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 100)
    rows = [r for r in made_up_vectors() if not (r[2] and 1e30 in r[2])] + [(None, 1, [1.0])]
    found = [tuple(r) for r in mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == expected_negatives(rows, lambda i: i % 10 == 0)


def test_extreme_components_do_not_fail(spark):
    rows = [(i, i % 2, [1e30 * (i + 1), 1.0]) for i in range(6)]
    assert mine_hard_negatives(table(spark, rows), F.col("vec_id") == 0).count() >= 0
