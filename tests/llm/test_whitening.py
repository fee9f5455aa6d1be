"""Whitening against the same steps on one small matrix."""

import math
import random

import numpy as np
import pytest

from coursepulse.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, digest string, n int"


def some_rows():
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1 + d) for d in range(6)], "x", i) for i in range(300)]
    rows += [(1000 + i, rows[3][1], "x", 0) for i in range(900)] + [rows[5]] * 2
    odd = [None, [1.0] * 5 + [None], [math.nan] + [0.0] * 5, [math.inf] * 6]
    return rows + [(2000 + i, vector, None, None) for i, vector in enumerate(odd)]


@pytest.mark.parametrize("weighted", [False, True])
def test_whitening_matches_a_plain_computation(spark, weighted):
    rows = some_rows()
    found = whiten(spark.createDataFrame(rows, SCHEMA), weighted=weighted).collect()
    kept = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, *_ in rows[:-4]]
    assert sorted(row.vec_id for row in found) == sorted(i for i, _ in kept)
    fit = np.array([v for _, v in kept]) if weighted else np.unique([v for _, v in kept], axis=0)
    centred = fit - fit.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    by_id = dict(kept)
    signs = None
    for row in found:
        x, w = by_id[row.vec_id], row.whitening
        assert w.n == len(fit) and w.deviation == int(((len(fit) * x - fit.sum(0)) ** 2).sum())
        expected = ((x - fit.mean(0)) @ directions / np.sqrt(variances))[::-1][:4]
        signs = np.sign(expected * w.whitened) if signs is None else signs
        assert np.allclose(signs * w.whitened, expected, atol=1e-9)
        assert np.allclose(w.explained, variances[::-1][:4] / variances.sum()) and w.identity_error < 1e-9


def test_no_rows_equal_rows_and_flat_directions(spark, tmp_path):
    for name, rows in {"none": [], "equal": [(1, [1.0, 2.0]), (2, [1.0, 2.0])], "flat": [(i, [float(i), 2.0, float(i)]) for i in range(5)],
                       "empty": [(1, []), (2, [])]}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = whitened_embeddings(spark, f"{tmp_path}/{name}").collect()
        assert [row.component for row in found] == ([1] * 5 if name == "flat" else [])
        if name == "flat":
            values = sorted(row.whitened for row in found)
            assert np.allclose(values, np.arange(-2, 3) / np.sqrt(2)) and all(math.isclose(row.explained, 1) for row in found)
