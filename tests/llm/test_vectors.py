"""Whitening, clustering and neighbour search against plain NumPy versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from sublife.llm import centroids, permutation_index, whitening
from sublife.llm.spectrum import count_above, leading_eigenpairs

SCHEMA = "vec_id long, embedding array<float>, note string"


def made_vectors(n=300, length=64, seed=0):
    rng = np.random.default_rng(seed)
    values = rng.standard_normal((n, length)).astype(np.float32)
    return (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float32)


@pytest.fixture(scope="module")
def odd_table(spark, scratch):
    """Vectors with copies under other ids, a repeated row and rows that take no part, as a stored table."""
    values = made_vectors()
    values[40:80] = values[40]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(values)]
    rows += [rows[7], (900, None, None), (920, [], None), (940, [0.5] * 3, None), (960, [float("nan")] * 64, None),
             (980, [float("inf")] + [0.0] * 63, None), (1000, [None] + [0.1] * 63, None), (1020, [0.0] * 64, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/odd-vectors/embeddings.parquet")
    return f"{scratch}/odd-vectors", np.vstack([values, values[7:8], np.zeros((1, 64))]).astype(float), [*range(300), 7, 1020]


@pytest.fixture(scope="module")
def no_vectors(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/no-vectors/embeddings.parquet")
    return f"{scratch}/no-vectors"


def test_counts_match_eigenvalues():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 30):
        matrix = rng.standard_normal((size, size))
        matrix += matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in (*rng.uniform(-8, 8, 10), 0.0):
            assert count_above(matrix, shift) == (values > shift).sum()
    assert count_above(np.zeros((3, 3)), 0.0) == 0
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_leading_eigenpairs_with_equal_close_and_zero_values():
    rng = np.random.default_rng(2)
    basis, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    want = np.array([9.0, 5, 5, 5, 2 + 1e-7, 2, 1e-3, 0, 0, 0, 0, 0])
    matrix = basis * want @ basis.T
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 10)
    assert np.allclose(values, want[:7], rtol=1e-9, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(7), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9)
    assert len(leading_eigenpairs(np.zeros((4, 4)), 3)[0]) == 0


def test_whitening(spark, odd_table):
    root, values, ids = odd_table
    points = np.floor(64 * values).astype(np.int64) + 1_000_000
    fit = np.unique(points, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    spectrum, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    rows = whitening.whitened_embeddings(spark, root).toPandas()
    assert len(rows) == 16 * len(ids) and set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-9
    deviations = {i: int(d) for i, d in zip(ids, ((n * points - sums) ** 2).sum(axis=1), strict=True)}
    assert all(deviations[i] == d for i, d in zip(rows["vec_id"], rows["deviation"], strict=True))
    for component in range(1, 17):
        part = rows[rows["component"] == component].drop_duplicates("vec_id").set_index("vec_id")
        assert np.isclose(part["explained"].iloc[0], spectrum[-component] / spectrum.sum())
        want = (points - sums / n) @ vectors[:, -component] / np.sqrt(spectrum[-component])
        got = part.loc[ids, "whitened"].to_numpy()
        assert np.allclose(got, want, atol=1e-6) or np.allclose(got, -want, atol=1e-6)


def test_whitening_exact_for_large_values_and_few_directions(spark):
    points = spark.createDataFrame([(1, [10**8, 0]), (2, [-10**8, 0]), (3, [7, 0])], "vec_id long, point array<long>")
    learned = whitening.learn(points)
    rows = whitening.whitened(points, learned).collect()
    assert {r["vec_id"]: int(r["deviation"]) for r in rows} == {
        1: (3 * 10**8 - 7) ** 2, 2: (3 * 10**8 + 7) ** 2, 3: 14**2}
    assert {r["component"] for r in rows} == {1}
    same = points.where("vec_id = 1")
    assert whitening.whitened(same, whitening.learn(same)).count() == 0


def test_clusters(spark, odd_table):
    root, values, ids = odd_table
    points = np.floor(64 * values).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:16]
    centres = points[first]
    for step in range(4):
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < 3:
            centres = np.array([points[nearest == c].sum(axis=0) // max((nearest == c).sum(), 1) if (nearest == c).any() else old
                                for c, old in enumerate(centres)])
    least = distances.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    want = sorted((i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), digests[c])
                  for i, c, d in zip(ids, nearest, least, strict=True))
    assert sorted(map(tuple, centroids.embedding_clusters(spark, root).collect())) == want


def brute_neighbours(values, ids, k=20):
    rows = {}
    for at, query in enumerate(ids):
        if query % 20 == 0:
            scores = values @ values[at]
            order = sorted((-round(s, 12), i) for s, i in zip(scores, ids, strict=True) if i != query)
            rows[query] = [i for _, i in dict.fromkeys(order)][:k]
    return rows


def test_neighbours_exact_where_all_are_compared(spark, odd_table):
    root, values, ids = odd_table
    want = brute_neighbours(values[:300], ids[:300])
    rows = permutation_index.embedding_neighbours(spark, root).toPandas().sort_values(["query_id", "rank"])
    assert {q: part["vec_id"].tolist() for q, part in rows.groupby("query_id")} == want or _recall(rows, want) == 1
    assert all(part["rank"].tolist() == list(range(1, 21)) for _, part in rows.groupby("query_id"))
    at = dict(zip(ids, values, strict=True))
    assert all(abs(at[r.query_id] @ at[r.vec_id] - r.score) < 1e-12 for r in rows.itertuples())


def _recall(rows, want):
    got = rows.groupby("query_id")["vec_id"].apply(set).to_dict()
    return sum(len(set(found) & got[q]) for q, found in want.items()) / sum(map(len, want.values()))


def test_neighbours_recall_over_several_blocks(spark, monkeypatch):
    values = made_vectors(4000, seed=3)
    values[1000:2400] = values[1000] + made_vectors(1400, seed=4) * np.float32(0.01)  # a third are near copies
    monkeypatch.setattr(permutation_index, "BLOCK_VECTORS", 1500)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 120)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    rows = permutation_index.nearest(table, "vec_id % 20 = 0").toPandas()
    assert len(rows) == 200 * 20
    assert _recall(rows, brute_neighbours(values.astype(float), range(4000))) >= 0.9


def test_few_vectors_give_all_candidates(spark):
    table = spark.createDataFrame([(20, [1.0, 0.0]), (3, [0.5, 0.0]), (2, [0.5, 0.0])], "vec_id long, embedding array<float>")
    rows = permutation_index.nearest(table, "vec_id % 20 = 0").orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(20, 1, 2, 0.5), (20, 2, 3, 0.5)]


@pytest.mark.parametrize("query", [whitening.whitened_embeddings, centroids.embedding_clusters,
                                   permutation_index.embedding_neighbours])
def test_empty_table(spark, no_vectors, query):
    assert query(spark, no_vectors).count() == 0
