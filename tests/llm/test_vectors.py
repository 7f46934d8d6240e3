"""Near-duplicate vectors and vector clusters against plain versions, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import clustering, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, size int, node string, part string"


def table(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, 1, "x", "y") for i, v in rows], SCHEMA).repartition(5)


def plain_groups(rows, least=0.95):
    """n_links and component_id of every row, from all pairs."""
    def usable(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    units = [np.array(v, dtype=np.float32).astype(float) if usable(v) else None for _, v in rows]
    units = [None if u is None else u / np.linalg.norm(u) for u in units]
    linked = [{b for b in range(len(rows)) if b != a and units[a] is not None and units[b] is not None
               and len(units[a]) == len(units[b]) and units[a] @ units[b] >= least} for a in range(len(rows))]
    found = []
    for a, (vec_id, _) in enumerate(rows):
        reached, open_rows = {a}, [a]
        while open_rows:
            new = linked[open_rows.pop()] - reached
            reached |= new
            open_rows.extend(new)
        names = [rows[b][0] for b in reached if rows[b][0] is not None]
        component = min(names) if names else None
        found.append((vec_id, len(linked[a]), component, vec_id == component))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def vectors():
    """Close and wide groups of near copies, chains, scaled and equal copies, and single vectors."""
    rng = np.random.default_rng(3)
    found = list(rng.normal(size=(300, 20)))
    for copies, spread in [(400, 0.02), (150, 0.05), (60, 0.07), (60, 0.09)]:
        centre = rng.normal(size=20)
        found += [centre + spread * np.linalg.norm(centre) * rng.normal(size=20) for _ in range(copies)]
    chain = np.zeros((30, 20))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(30) / 5), np.sin(np.arange(30) / 5)
    found += [*chain, *(3 * found[0:5]), *(found[300:320] * 3)]
    return [(i * 37 % 5003, [float(x) for x in v]) for i, v in enumerate(found)]


@pytest.mark.parametrize("tile", [2048, 50])
def test_similar_vectors_match_all_pairs(spark, vectors, monkeypatch, tile):
    monkeypatch.setattr(vector_dedup, "TILE", tile)
    found = vector_dedup.similar_vectors(table(spark, vectors)).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain_groups(vectors)


def test_similar_vectors_on_odd_rows(spark):
    one = [0.5, -0.25, 1.0]
    rows = [(1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [1.0, None, 1.0]), (5, [1.0, math.nan, 0.0]), (6, [math.inf, 0.0, 0.0]),
            (9, one), (8, one), (8, [-x for x in one]), (None, one), (None, [7.0, 7.0, -7.0]), (10, [*one, 0.0]), (11, [3e38, 0.0, 0.0]),
            (12, [1e-38, 0.0, 0.0]), (13, [-0.0, 1.0, 0.0]), (14, [0.0, 1.0, 0.0])]
    found = vector_dedup.similar_vectors(table(spark, rows)).collect()
    expected = [(None if vec_id is None else vec_id, links, component, kept if vec_id is not None else component is None)
                for vec_id, links, component, kept in plain_groups(rows)]
    assert sorted((tuple(r) for r in found), key=str) == sorted(expected, key=str)
    assert vector_dedup.similar_vectors(table(spark, rows).where("false")).collect() == []


def test_clusters_match_plain_means(spark):
    rng = np.random.default_rng(4)
    good = [(i, [float(x) for x in np.float32(rng.normal(size=64) * 3 + (i % 5) * rng.normal())]) for i in range(300)]
    good += [(1000, good[0][1]), (1001, good[0][1]), (7, good[9][1])]
    odd = [(2000, None), (2001, [1.0] * 63), (2002, [None] + [1.0] * 63), (2003, [math.nan] * 64), (2004, [math.inf] * 64), (2005, [1e30] * 64)]
    points = clustering.whole_vectors(table(spark, good + odd))
    whole = np.array([[math.floor(64 * x) for x in v] for _, v in good])
    order = sorted(range(len(good)), key=lambda i: (hashlib.sha256(f"1:{good[i][0]}".encode()).hexdigest(), list(whole[i])))
    centres = whole[order[:16]]
    for _ in range(3):
        cluster = np.square(whole[:, None] - centres).sum(axis=2).argmin(axis=1)
        centres = np.array([whole[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centres[c]
                            for c in range(16)])
    distance = np.square(whole[:, None] - centres).sum(axis=2)
    learnt = clustering.learn_centroids(points)
    assert learnt == centres.tolist()
    assert sorted(map(tuple, clustering.assign(points, learnt).collect())) == \
        sorted((i, int(d.argmin()), int(d.min())) for (i, _), d in zip(good, distance, strict=True))


def test_few_and_no_vectors_to_cluster(spark):
    points = clustering.whole_vectors(table(spark, [(1, [1.0] * 64), (None, [2.0] * 64)]))
    learnt = clustering.learn_centroids(points)
    assert learnt == [[96] * 64]
    assert sorted(r.distance for r in clustering.assign(points, learnt).collect()) == [64 * 32 ** 2] * 2
    none = points.where(F.lit(False))
    assert clustering.learn_centroids(none) == []
    assert clustering.assign(none, []).collect() == []
