"""Singular vectors against a dense decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.operators.factors import singular_vectors
from ratewise.functions.parsing import strict_double
from ratewise.plans.matrix import matrix_factors
from ratewise.sources.matrix_text import matrix_cells
from ratewise.sources.tables import read_table

CELLS = "matrix_name string, row_id string, col_id string, val double"


def _factors(found):
    """Per matrix: singular values by component, and the weights of each side's labels."""
    values, sides = {}, {}
    for r in found.collect():
        values.setdefault(r.matrix_name, {})[r.component] = r.singular_value
        sides.setdefault((r.matrix_name, r.component, r.side), {})[r.label] = r.weight
    return values, sides


def _dense(cells):
    rows, cols = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    dense = np.zeros((len(rows), len(cols)))
    for row, col, val in cells:
        dense[rows.index(row), cols.index(col)] += val
    return rows, cols, dense


def _check(cells, name, values, sides, rank):
    rows, cols, dense = _dense(cells)
    left, sizes, right = np.linalg.svd(dense, full_matrices=False)
    rank = min(rank, int((sizes > 1e-9 * sizes[0]).sum()))
    assert sorted(values[name]) == list(range(1, rank + 1))
    assert [values[name][k + 1] for k in range(rank)] == pytest.approx(sizes[:rank], rel=1e-3)
    down, across = (np.array([[sides[name, k, side].get(label, 0.0) for k in range(1, rank + 1)] for label in labels])
                    for side, labels in (("row", rows), ("col", cols)))
    for vectors in (down, across):
        assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-9)
    # Vectors of nearly equal values may mix, so what counts is how much of the matrix they leave out.
    missed = np.linalg.norm(dense - (down * [values[name][k] for k in range(1, rank + 1)]) @ across.T)
    least = np.linalg.norm(dense - (left[:, :rank] * sizes[:rank]) @ right[:rank])
    assert missed <= 1.001 * least + 1e-9 * sizes[0]


def test_vectors_rebuild_the_best_approximation(spark):
    rng = np.random.default_rng(6)
    low = rng.normal(size=(70, 3)) @ rng.normal(size=(3, 40))
    matrices = {
        "low rank": [(f"r{i}", f"c{j}", float(low[i, j])) for i in range(70) for j in range(40)],
        "sparse": [(str(rng.integers(60)), str(rng.integers(50)), float(rng.integers(1, 5))) for _ in range(500)],
        "one cell, listed twice": [("a", "b", 2.0), ("a", "b", -5.0)],
    }
    rows = [(name, *cell) for name, cells in matrices.items() for cell in cells]
    # The cells of this matrix cancel out.
    rows += [("zero", "a", "b", 1.0), ("zero", "a", "b", -1.0), ("zero", "c", "b", 0.0)]
    values, sides = _factors(singular_vectors(spark.createDataFrame(rows, CELLS).repartition(5), rank=4))
    assert set(values) == set(matrices)
    for name, cells in matrices.items():
        _check(cells, name, values, sides, 4)
    assert singular_vectors(spark.createDataFrame([], CELLS)).count() == 0


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_factors_of_stored_matrices(spark, data_root, data_set):
    data_dir = f"{data_root}/{data_set}"
    values, sides = _factors(matrix_factors(spark, data_dir))
    matrices = {}
    cells = matrix_cells(read_table(spark, data_dir, "matrix_lines"), numeric=True)
    for name, row, col, val in cells.select("matrix_name", "row_id", "col_id", strict_double("val")).collect():
        matrices.setdefault(name, []).append((row, col, val))
    assert set(values) == set(matrices)
    for name, listed in matrices.items():
        _check(listed, name, values, sides, 5)
