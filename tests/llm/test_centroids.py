"""k-means with bounds against a plain version that computes every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from epilake.llm import centroids, jobs

SIZE, CLUSTERS = 64, 16


def _plain(rows: list[tuple[int, list[float] | None]], rounds: int = 3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == SIZE and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    middle = [v for _, v in order[:CLUSTERS]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))

    for _ in range(rounds):
        members = [[] for _ in middle]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        middle = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, middle)]
    return {i: nearest(v) for i, v in kept}, middle


def _rows():
    rng = np.random.default_rng(5)
    spots = rng.normal(size=(20, SIZE))
    rows = [(i, (spots[i % 20] + rng.normal(scale=0.05, size=SIZE)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(100)]  # copies
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0] * 63, [0.0] * SIZE, [nan] + [1.0] * 63, [inf] * SIZE, [None] + [1.0] * 63]
    return rows + [(2000 + i, v) for i, v in enumerate(odd)]


def test_every_round_is_exact(spark, tmp_path):
    rows = _rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    table.selectExpr("*", "0 AS cluster", "'x' AS id").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r["vec_id"]: r for r in jobs.vector_clusters(spark, str(tmp_path)).collect()}
    want, middle = _plain(rows)
    assert {i: (r["distance"], r["cluster"]) for i, r in found.items()} == want
    for r in found.values():
        assert r["inertia"] == sum(d for d, _ in want.values())
        assert r["cluster_inertia"] == sum(d for d, k in want.values() if k == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, middle[r["cluster"]])).encode()).hexdigest()
    assert sum(r["comparisons"] for r in found.values()) < 0.6 * len(found) * 4 * CLUSTERS


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(table, size=2).collect()
    assert len(found) == 3 and {r["inertia"] for r in found} == {0}
    assert centroids.cluster_vectors(table.limit(0), size=2).count() == 0


def test_loosening_covers_the_sphere_and_undercuts_the_drift():
    rng = np.random.default_rng(1)
    old = rng.normal(size=(6, 8)) * 10
    new, radius = old + rng.normal(size=(6, 8)), np.full(6, 2.0)
    loose = centroids.loosening(old, new, radius)
    for own in range(6):
        inside = rng.normal(size=(5000, 8))
        inside = old[own] + inside / np.linalg.norm(inside, axis=1)[:, None] * radius[own] * rng.random((5000, 1))
        for other in range(6):
            nearer = np.linalg.norm(inside - old[other], axis=1) - np.linalg.norm(inside - new[other], axis=1)
            assert nearer.max() <= loose[own, other] + 1e-9
    assert loose.sum() < 0.8 * 6 * np.linalg.norm(new - old, axis=1).sum()
