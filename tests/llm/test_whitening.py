"""Whitening against numpy's own eigenvalues on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, whitened int, _white string"


def _rows(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], 0, 1, "x") for i, v in enumerate(vectors)]


def _vectors(n=400, width=12):
    draw = np.random.default_rng(5)
    return draw.standard_normal((n, 4)) @ draw.standard_normal((4, width)) + draw.standard_normal((n, width)) * 0.3 + 0.7


def test_tridiagonal_solver_matches_numpy_also_with_repeated_eigenvalues():
    draw = np.random.default_rng(1)
    turn, _ = np.linalg.qr(draw.standard_normal((20, 20)))
    for values in (np.arange(20.0), np.repeat([5.0, 2.0, 1.0, 0.5], 5), np.ones(20), np.r_[1.0, 1 + 1e-12, np.zeros(18)]):
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        diagonal, beside, rotation = whitening.tridiagonal(matrix)
        found = whitening.leading_eigenvalues(diagonal, beside, 12)
        np.testing.assert_allclose(found, np.sort(values)[::-1][:12], atol=1e-12)
        vectors = rotation @ whitening.eigenvectors(diagonal, beside, found)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(12), atol=1e-11)
        np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-11)


def test_whitened_rows_match_a_direct_computation(spark, tmp_path):
    vectors = _vectors()
    odd = [None, [1.0, math.nan] + [0.0] * 10, [math.inf] * 12, [None] * 12]
    table = spark.createDataFrame(_rows([*vectors, *odd, vectors[0]]), SCHEMA)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = jobs.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").toPandas()
    assert list(got.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    kept = np.vstack([vectors, vectors[:1]]).astype(np.float32).astype(np.float64)
    ids = [*range(len(vectors)), len(vectors) + len(odd)]
    x = np.floor(64 * kept).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert got["n"].unique().tolist() == [n]
    assert got["vec_id"].unique().tolist() == ids
    deviation = got.groupby("vec_id")["deviation"].first()
    assert deviation.tolist() == [sum(int(d) ** 2 for d in n * row - sums) for row in x]
    centred = x - sums / n
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    values, columns = values[::-1], columns[:, ::-1]
    want = centred @ columns / np.sqrt(values)
    white = got["whitened"].to_numpy().reshape(n, 12)
    np.testing.assert_allclose(white * np.sign(white[0]), want * np.sign(want[0]), atol=1e-9)
    np.testing.assert_allclose(got["explained"].to_numpy()[:12], values / values.sum(), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and 0 <= got["identity_error"][0] < 1e-9


def test_flat_directions_short_vectors_and_empty_tables(spark, tmp_path):
    # Three points on a line: one component. The second vector lacks its last entry, which counts as zero.
    table = spark.createDataFrame(_rows([[1, 0, 0], [2, 0], [3, 0, 0]]), SCHEMA)
    model = whitening.fit_whitening(table)
    assert len(model.variances) == 1 and model.n == 3
    white = whitening.whiten(table.drop("whitened"), model).orderBy("vec_id").collect()
    assert [round(r["whitened"][0], 6) for r in white] == [-1.224745, 0.0, 1.224745]
    assert [int(r["deviation"]) for r in white] == [192**2, 0, 192**2]
    for name, rows in (("none", []), ("same", [[1, 2]] * 3)):
        spark.createDataFrame(_rows(rows), SCHEMA).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert jobs.whitened_embeddings(spark, str(tmp_path / name)).collect() == []


def test_too_large_entries_are_refused(spark):
    table = spark.createDataFrame(_rows([[1e30, 0.0]]), SCHEMA)
    with pytest.raises(Exception, match="entry of"):
        whitening.fit_whitening(whitening.complete_vectors(table))


def test_result_does_not_depend_on_partitions(spark):
    table = spark.createDataFrame(_rows(_vectors(100)), SCHEMA)
    one, many = (whitening.fit_whitening(table.repartition(p, F.rand(p))) for p in (1, 7))
    np.testing.assert_array_equal(one.components, many.components)
