"""Whitened embeddings against a plain eigendecomposition of their covariance."""

from fractions import Fraction

import numpy as np
import pytest

from clinicflow.llm import whitening


def made_up(rng, n, d):
    return (rng.standard_normal((n, d)) @ rng.standard_normal((d, d)) / 3).astype(np.float32)


def plain(rows):
    """Exact deviations and the whitened coordinates by LAPACK, for rows without odd entries."""
    x = np.floor(64 * np.array(rows, dtype=float)).astype(np.int64) + 1_000_000
    u = x * len(x) - x.sum(axis=0)
    centred = u / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return (u.astype(object) ** 2).sum(axis=1), values[::-1], centred @ vectors[:, ::-1]


@pytest.mark.parametrize("n, d, repeats", [(400, 6, 1), (30, 40, 1), (300, 5, 50)])
def test_whitened_embeddings_equal_an_eigendecomposition(spark, tmp_path, n, d, repeats):
    rows = made_up(np.random.default_rng(n), n, d).tolist()
    rows += [rows[0]] * repeats
    odd = [(-1, None, 0), (-2, [1.0] * (d - 1) + [None], 0), (-3, [float("nan")] * d, 0), (-4, [float("inf")] * d, 0), (-5, [], 0), (-6, [1.0], 0), (-7, [1e30] * d, 0)]
    table = spark.createDataFrame([(i, r, 1) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<float>, n int")
    table.repartition(20).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    deviations, values, projected = plain(rows)
    size = min(32, int((values > 1e-9 * values[0]).sum()))
    assert len(got) == size * len(rows) and {r.n for r in got} == {len(rows)} and {r.deviation - deviations[r.vec_id] for r in got} == {0}
    assert got[0].identity_error < 1e-9
    found = np.zeros((len(rows), size))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    expected = projected[:, :size] / np.sqrt(values[:size])
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-6 and np.linalg.matrix_rank(np.sign(found * expected).sum(axis=0)[None]) == 1
    assert (np.abs((found * expected).sum(axis=0)) > 0.999 * len(rows)).all()


def test_tables_without_variance_have_no_components(spark, tmp_path):
    for name, rows in (("none", []), ("equal", [(1, [1.0, 2.0]), (None, [1.0, 2.0])])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whitening.whitened_embeddings(spark, str(tmp_path / name)).collect() == []


def test_rank_one_changes_keep_the_decomposition():
    """Also for repeated eigenvalues, changes along an eigenvector and vectors of very different size."""
    rng = np.random.default_rng(1)
    rows = np.concatenate([np.eye(12), np.eye(12), made_up(rng, 300, 12), 1e6 * np.eye(12)[:3], 1e-6 * rng.standard_normal((20, 12))])
    whole, half = whitening.Spectrum.empty(12), whitening.Spectrum.empty(12)
    for r in rows[:200]:
        whole.add(r)
    for r in rows[200:]:
        half.add(r, 2)
    whole.join(half)
    all_rows = np.concatenate([rows[:200], rows[200:], rows[200:]])
    scatter = (all_rows - all_rows.mean(axis=0)).T @ (all_rows - all_rows.mean(axis=0))
    assert whole.n == len(all_rows) and np.allclose(whole.mean, all_rows.mean(axis=0))
    assert np.abs(whole.vectors * whole.values @ whole.vectors.T - scatter).max() < 1e-12 * np.abs(scatter).max()
    assert np.abs(whole.vectors.T @ whole.vectors - np.eye(12)).max() < 1e-12


def test_large_entries_keep_exact_deviations():
    x = np.array([[1 << 50, 5], [-(1 << 50), 6], [3, 4]])
    fit = whitening.Whitening(3, np.array([sum(map(int, c)) for c in x.T], dtype=object), np.eye(2), np.ones(2), 2.0)
    assert fit.deviations(x).tolist() == [[3 * int(v) - int(s) for v, s in zip(r, fit.sums)] for r in x]
    assert fit.centred(x)[0, 0] == float(Fraction(3 * (1 << 50) - 3, 3))
