"""The vector index against all pairs of small made-up tables."""

import numpy as np
import pytest

from arrears.llm import pivots

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def all_pairs(rows):
    """Links, lowest reachable id and whether it is the vector's own, by comparing every pair."""
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    units = [np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if ok else None
             for (_, v), ok in zip(rows, usable)]
    links = [[j for j in range(len(rows)) if j != i and usable[i] and usable[j] and units[i] @ units[j] >= 0.95]
             for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        seen, open_ = {i}, [i]
        while open_:
            open_ = [k for j in open_ for k in links[j] if k not in seen and not seen.add(k)]
        component = min(rows[j][0] for j in seen)
        out.append((rows[i][0], len(links[i]), component, rows[i][0] == component))
    return sorted(out)


@pytest.mark.parametrize("block", [2048, 7])
def test_equals_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] * rng.uniform(0.1, 9) + 0.02 * rng.normal(size=16)).tolist()) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(20)] + [(3, rows[3][1])]
    rows += [(300, None), (301, []), (302, [0.0] * 16), (303, [float("nan")] + [1.0] * 15), (304, [None] + [1.0] * 15),
             (305, [float("inf")] + [1.0] * 15)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], SCHEMA).repartition(4)
    got = pivots.near_vectors(docs, block=block).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == all_pairs(rows)


def test_recall_just_above_the_limit(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(size=(3000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    noise = rng.normal(size=a.shape)
    noise -= (noise * a).sum(axis=1)[:, None] * a
    noise /= np.linalg.norm(noise, axis=1)[:, None]
    b = 0.951 * a + np.sqrt(1 - 0.951**2) * noise
    rows = [(i, v.tolist(), None) for i, v in enumerate(np.concatenate([a, b]))]
    got = pivots.near_vectors(spark.createDataFrame(rows, SCHEMA)).agg({"n_links": "sum"}).first()[0]
    assert 0.95 * 6000 <= got <= 6000


def test_tables_without_usable_vectors(spark):
    assert pivots.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    got = pivots.near_vectors(spark.createDataFrame([(1, None, None), (None, [0.0], None)], SCHEMA)).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {(1, 0, 1, True), (None, 0, None, True)}
