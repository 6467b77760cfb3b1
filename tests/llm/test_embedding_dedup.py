"""Links and groups of embeddings against all pairs, with many small leaves and with large ones cut into blocks."""

import numpy as np
import pytest

from ledgerloom.llm import embedding_dedup, jobs


def _direct(rows):
    """Links and smallest reachable id, from all pairs in double precision."""
    good = [i for i, (_, v, label) in enumerate(rows) if label is not None and v is not None and np.isfinite(v).all() and np.any(v)]
    unit = np.array([np.float32(rows[i][1]).astype(float) for i in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([rows[i][2] for i in good])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.array([rows[i][0] for i in good])
    for _ in rows:
        best = np.minimum(group, np.where(linked, group, group.max()).min(axis=1, initial=group.max()))
        if (best == group).all():
            break
        group = best
    out = {r[0]: (0, r[0]) for r in rows}
    return out | {rows[i][0]: (int(n), int(g)) for i, n, g in zip(good, linked.sum(axis=1), group)}


@pytest.mark.parametrize("leaf, sample, block", [(20, 60, 2048), (100_000, 50_000, 64)])
def test_registered_job_equals_all_pairs(spark, tmp_path, monkeypatch, leaf, sample, block):
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", leaf)
    monkeypatch.setattr(embedding_dedup, "SAMPLE_ROWS", sample)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    draw = np.random.default_rng(9)
    centres = draw.standard_normal((60, 24))
    vectors = [(centres[i % 60] + 0.12 * (1 + i % 3) * draw.standard_normal(24)).tolist() for i in range(700)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(900 + i, vectors[3], 1) for i in range(90)]
    rows += [(2000, None, 0), (2001, [0.0] * 24, 0), (2002, [float("inf")] * 24, 0), (2003, vectors[0], None)]
    schema = "vec_id long, embedding array<float>, label int, leaves string, copies string"
    spark.createDataFrame([(*r, "x", "y") for r in rows], schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = jobs.duplicate_embeddings(spark, str(tmp_path))
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got.collect()}
    want = _direct(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.collect())
    assert found == want


def test_empty_table(spark):
    assert embedding_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_leaves_stay_even_beyond_the_sample():
    draw = np.random.default_rng(2)
    unit = lambda n: (lambda v: v / np.linalg.norm(v, axis=1, keepdims=True))(draw.standard_normal((n, 32)))
    forest = embedding_dedup.grow_forest(unit(200), 7, 2, 1)  # 128 leaves, a sample of less than two for each
    _, leaves = embedding_dedup.leaves_of(unit(20_000), forest, spill=0.0)
    sizes = np.unique(leaves, return_counts=True)[1]
    assert len(sizes) > 240 and sizes.max() < 8 * 20_000 / 128
