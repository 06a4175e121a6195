"""Links and groups of made-up embeddings against a comparison of all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from seaboard.llm import near_vectors, queries

SCHEMA = "vec_id long, embedding array<float>, label int, id long, copies string"


def _close(rng, x: np.ndarray, cosine: float) -> np.ndarray:
    x = x / np.linalg.norm(x)
    y = rng.normal(size=x.shape)
    y -= (y @ x) * x
    return cosine * x + (1 - cosine**2) ** 0.5 * y / np.linalg.norm(y)


def _all_pairs(vectors: list, similarity: float) -> tuple[list[int], list[int]]:
    """Links and smallest reachable row number of each vector."""
    links, root = [0] * len(vectors), list(range(len(vectors)))
    unit = [None if v is None or None in v or not np.isfinite(v).all() or not np.any(v) else np.array(v, np.float32).astype(float) for v in vectors]
    unit = [None if v is None else v / np.linalg.norm(v) for v in unit]
    for i, x in enumerate(unit):
        for j, y in enumerate(unit[:i]):
            if x is not None and y is not None and len(x) == len(y) and x @ y >= similarity:
                links[i] += 1
                links[j] += 1
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return links, root


def test_groups_match_all_pairs(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = []
    for size in (64, 64, 64, 20):
        center = rng.normal(size=size)
        vectors += [center.tolist(), center.tolist(), (center * 3).tolist()] + [_close(rng, center, c).tolist() for c in np.linspace(0.96, 0.999, 25)]
    chain = [rng.normal(size=64)]
    for _ in range(12):
        chain.append(_close(rng, chain[-1], 0.97))
    vectors += [v.tolist() for v in chain] + rng.normal(size=(300, 64)).tolist()
    vectors += [None, [], [0.0] * 64, [1.0, None] * 32, [float("nan")] * 64, [float("inf")] * 64, [2.0], [5.0], [-1.0], [1e-30] * 64, [1e30] * 64]
    rows = [(i, v, i % 3, 7, "x") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(os.path.join(tmp_path, "embeddings.parquet"))
    links, root = _all_pairs(vectors, 0.9)
    got = queries.near_vector_groups(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(i, n, r, i == r) for i, (n, r) in enumerate(zip(links, root, strict=True))]


def test_most_pairs_at_the_bound_are_found(spark):
    rng = np.random.default_rng(2)
    first = rng.normal(size=(1000, 64))
    vectors = [v.tolist() for x in first for v in (x, _close(rng, x, 0.901))]
    found = near_vectors.near_vectors(spark.createDataFrame([(i, v, 0, 0, "") for i, v in enumerate(vectors)], SCHEMA))
    assert found.where("n_links = 1").count() >= 0.85 * len(vectors)


def test_blocks_of_a_large_group_are_counted_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    center = rng.normal(size=32)
    vectors = [_close(rng, center, 0.99).tolist() for _ in range(90)]
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    found = near_vectors.near_vectors(spark.createDataFrame([(i, v, 0, 0, "") for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(89, 0)}


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, [1.0, 2.0], 0, 0, ""), (4, [1.0, 2.0], 0, 0, ""), (4, [1.0, 2.0], 0, 0, ""), (9, [1.0, 2.0], 0, 0, ""), (5, None, 0, 0, "")]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 0, None, True), (4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False), (5, 0, 5, True)], key=str)
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", [1.0, 2.5])
def test_lattice_points_are_the_nearest(scale):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 8)) * scale
    whole = np.stack(np.meshgrid(*[[-1, 0, 1]] * 8, indexing="ij"), -1).reshape(-1, 8)
    near = np.concatenate([whole[whole.sum(1) % 2 == 0], np.stack(np.meshgrid(*[[-0.5, 0.5]] * 8, indexing="ij"), -1).reshape(-1, 8)])
    near = near[(near.sum(1) % 2 == 0) & ((near**2).sum(1) <= 2)]
    assert len(near) == 241
    point = near_vectors.nearest_point(x)
    distances = np.sort(((x[:, None] - point[:, None] - near) ** 2).sum(2), 1)
    assert np.allclose(((x - point) ** 2).sum(1), distances[:, 0])
    assert np.allclose(((x - near_vectors.next_point(x, point)) ** 2).sum(1), distances[:, 1])
