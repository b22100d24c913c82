"""Nearest-neighbour jobs against a NumPy brute-force version of the same model chain."""

from __future__ import annotations

import numpy as np
import pytest

from fallwatch.plans import knn
from fallwatch.plans.feature_table import build_feature_table


def _table(spark, base_dir):
    rows = build_feature_table(spark, base_dir).collect()
    return [r for r in rows if all(v is not None for v in r["features"])]


def _chain(fit_x, query_x, components=15):
    mean, std = fit_x.mean(0), fit_x.std(0)
    scale = np.where(std <= 1e-12 * np.maximum(1, np.abs(mean)), 1.0, std)
    z = (fit_x - mean) / scale
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False))
    vectors = vectors[:, np.argsort(values)[::-1]][:, :min(components, len(fit_x), fit_x.shape[1])]
    return z @ vectors, ((query_x - mean) / scale) @ vectors


def _vote(ref_pcs, ref_ids, ref_labels, q, k, p):
    diff = np.abs(ref_pcs - q)
    dist = diff.sum(1) if p == 1 else np.sqrt((diff ** 2).sum(1))
    order = sorted(range(len(ref_ids)), key=lambda i: (round(dist[i], 9), ref_ids[i]))[:k]
    return float(np.mean([ref_labels[i] for i in order]))


@pytest.mark.parametrize("p", [1, 2])
def test_classify_matches_brute_force(spark, sf_mid, p):
    rows = _table(spark, sf_mid)
    train = [r for r in rows if r["split"] == "train"]
    test = [r for r in rows if r["split"] == "test"]
    fit_pcs, query_pcs = _chain(np.array([r["features"] for r in train]), np.array([r["features"] for r in test]))
    ids, labels = [r["recording_id"] for r in train], [r["label"] for r in train]
    want = {r["recording_id"]: _vote(fit_pcs, ids, labels, query_pcs[i], 5, p) for i, r in enumerate(test)}
    job = knn.knn_manhattan if p == 1 else knn.knn_euclidean
    got = {r["recording_id"]: (r["score"], r["prediction"]) for r in job(spark, sf_mid).collect()}
    assert set(got) == set(want)
    for rid, share in want.items():
        assert got[rid][0] == pytest.approx(share)
        assert got[rid][1] == int(share > 0.5)


def _f2(y, pred):
    tp = sum(1 for a, b in zip(y, pred) if a == 1 and b == 1)
    fp = sum(1 for a, b in zip(y, pred) if a == 0 and b == 1)
    fn = sum(1 for a, b in zip(y, pred) if a == 1 and b == 0)
    den = 5 * tp + 4 * fn + fp
    return 5 * tp / den if den else 0.0


def test_grid_search_matches_brute_force(spark, sf_mid):
    rows = sorted((r for r in _table(spark, sf_mid) if r["split"] == "train"), key=lambda r: r["recording_id"])
    folds = {}
    for label in (0, 1):
        members = [r for r in rows if r["label"] == label]
        n = len(members)
        q, rem = divmod(n, 10)
        sizes = [q + 1] * rem + [q] * (10 - rem)
        pos = 0
        for f, size in enumerate(sizes):
            for r in members[pos:pos + size]:
                folds[r["recording_id"]] = f
            pos += size
    got = {(r["n_neighbors"], r["p"], r["fold"], r["split"]): r["score"]
           for r in knn.grid_search(spark, sf_mid).collect()}
    x = np.array([r["features"] for r in rows])
    ids = [r["recording_id"] for r in rows]
    y = [r["label"] for r in rows]
    for f in range(10):
        fit = np.array([folds[i] != f for i in ids])
        fit_pcs, all_pcs = _chain(x[fit], x)
        fit_ids = [i for i, m in zip(ids, fit) if m]
        fit_y = [v for v, m in zip(y, fit) if m]
        for p in (1, 2):
            for k in (10, 17, 24):
                for split, sel in (("validation", ~fit), ("train", fit)):
                    preds = [int(_vote(fit_pcs, fit_ids, fit_y, all_pcs[i], k, p) > 0.5)
                             for i in np.flatnonzero(sel)]
                    want = _f2([y[i] for i in np.flatnonzero(sel)], preds)
                    assert got[(k, p, f, split)] == pytest.approx(want), (k, p, f, split)


def test_copies_are_projected_by_many_tasks(spark, monkeypatch):
    # Made-up features, joined into one small partition.
    x = np.random.default_rng(6).normal(size=(120, 63))
    data = spark.createDataFrame([(f"r{i}", i % 2, v.tolist(), i % 3) for i, v in enumerate(x)],
                                 "recording_id string, label int, features array<double>, fold int").coalesce(1)
    tasks = []
    store = knn.store

    def stored(points, path):
        tasks.append(points.rdd.getNumPartitions())
        return store(points, path)

    monkeypatch.setattr(knn, "store", stored)
    assert knn.cv_votes(data, 3, [1], [2]).count() == 3 * len(x)
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
