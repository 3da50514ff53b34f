import math

import numpy as np
import pytest

from tillcast.llm.whitening import whiten, whitened_embeddings

KIND = "id long, v array<float>"


def brute_force(vectors, components=4):
    """Variances, directions and the distinct list, from the covariance itself."""
    fit = np.array(sorted({tuple(math.floor(256 * float(c)) for c in v) for v in vectors}), np.int64)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    return fit, values[::-1][:components], directions[:, ::-1][:, :components], values.sum()


def check(found, vectors, near=1e-8):
    """``found``: rows by id; ``vectors``: usable vectors by id."""
    fit, values, directions, total = brute_force(vectors.values())
    n, sums = len(fit), fit.sum(axis=0)
    by_id = {}
    for r in found:
        by_id.setdefault(r[0], []).append(r[-6:])
    assert set(by_id) == set(vectors)
    signs = None
    for key, rows in by_id.items():
        rows.sort()
        x = np.array([math.floor(256 * float(c)) for c in vectors[key]], np.int64)
        want = (x - sums / n) @ directions / np.sqrt(values)
        got = np.array([r[3] for r in rows])
        signs = np.sign(got * want) if signs is None else signs
        assert [r[0] for r in rows] == [1, 2, 3, 4] and {r[1] for r in rows} == {n}
        assert {r[2] for r in rows} == {sum(int(n * a - b) ** 2 for a, b in zip(x, sums))}
        assert np.allclose(got * signs, want, atol=near)
        assert np.allclose([r[4] for r in rows], values / total, rtol=1e-9)
        assert rows[0][5] < 1e-9


def test_components_match_the_covariance(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(300, 6)) * [9, 5, 3, 2, .5, 1e-2] + [0, 40, 0, 0, 1, 0]).astype(np.float32)
    data[100:200] = data[0]  # a third of all rows are copies, which count once
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(data)]
    bad = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [math.nan] * 6), (904, [math.inf] * 6),
           (905, [1.0, 2.0]), (906, [3e38] * 6)]
    df = spark.createDataFrame(rows + bad, KIND).repartition(5)
    check(whiten(df, "v", "id").select("carried.id", "*").collect(), dict(rows))


def test_dependent_and_constant_dimensions(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-500, 500, size=(200, 4)) / 256
    data = np.column_stack([a, a[:, 0] + a[:, 1], np.ones(200), a[:, 2] * 2])
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    check(whiten(spark.createDataFrame(rows, KIND), "v", "id").select("carried.id", "*").collect(), dict(rows))


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0),
                                                 ([[0.0, 1.0], [2.0, 1.0]], 1)])
def test_only_components_with_variance_are_given(spark, vectors, components):
    df = spark.createDataFrame([(1, v) for v in vectors], KIND)
    assert len(whiten(df, "v", "id").collect()) == components * len(vectors)


def test_stored_embeddings(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    out = whitened_embeddings(spark, sf_small)
    assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    check(out.collect(), {r["vec_id"]: r["embedding"] for r in rows})
