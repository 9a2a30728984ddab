"""Leading singular vectors of sparse matrices, by random projection.

A thin block of vectors, a few more than are asked for, is multiplied by the matrix and its
transpose in turn until it spans the leading directions (Halko, Martinsson and Tropp,
"Finding Structure with Randomness", SIAM Review 2011).  Vectors lie in rows by label, so a
matrix may have any number of rows and columns.  To orthogonalise a block, each task reduces
its rows to a small triangle (QR), and only triangles of a matrix meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import ensure_checkpoint_dir

_TINY = 1e-12  # directions this much shorter than the longest are noise


def _triangles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One triangle with the same inner products as the task's rows, for each matrix."""
    found: dict[str, np.ndarray] = {}

    def written() -> Iterator[pd.DataFrame]:
        for name, triangle in found.items():
            yield pd.DataFrame({"matrix_name": name, "vector": list(triangle)})
        found.clear()

    for batch in batches:
        for name, rows in batch.groupby("matrix_name")["vector"]:
            block = np.stack(rows.to_numpy())
            found[name] = np.linalg.qr(np.vstack([found[name], block]) if name in found else block, mode="r")
        if len(found) > 10_000:
            yield from written()
    yield from written()


def _directions(triangles: pd.DataFrame) -> pd.DataFrame:
    """The lengths of a block's main directions, longest first, and how its columns combine to them."""
    _, sizes, turn = np.linalg.svd(np.stack(triangles["vector"].to_numpy()), full_matrices=False)
    turn = turn * np.sign(turn[np.arange(len(turn)), np.abs(turn).argmax(axis=1)])[:, None]
    kept = sizes > _TINY * sizes[0]
    return pd.DataFrame({"matrix_name": [triangles["matrix_name"].iloc[0]], "sizes": [sizes[kept]], "turn": [list(turn[kept])]})


def _main_directions(block: DataFrame) -> DataFrame:
    """``(matrix_name, sizes, turn)`` of a block ``(matrix_name, label, vector)``; no row for a matrix of zeros."""
    triangles = block.select("matrix_name", "vector").mapInPandas(_triangles, "matrix_name string, vector array<double>")
    found = triangles.groupBy("matrix_name").applyInPandas(
        _directions, "matrix_name string, sizes array<double>, turn array<array<double>>")
    return found.filter(F.size("sizes") > 0)


def _dot(a, b):
    terms = F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0)))  # the shorter one ends in zeros
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)


def _turned(block: DataFrame, directions: DataFrame, unit: bool) -> DataFrame:
    """The block's rows along its directions, scaled to unit length if ``unit``."""
    along = F.transform("turn", lambda t: _dot(F.col("vector"), t))
    if unit:
        along = F.zip_with(along, "sizes", lambda x, size: x / size)
    return block.join(directions, "matrix_name").select("matrix_name", "label", along.alias("vector"))


def _product(cells: DataFrame, block: DataFrame, inner: str, outer: str, width: int) -> DataFrame:
    """Multiply each matrix, read from ``inner`` to ``outer`` labels, by its block of at most ``width`` vectors."""
    sums = [F.sum(F.col("val") * F.coalesce(F.get("vector", F.lit(i)), F.lit(0.0))).alias(f"v{i}") for i in range(width)]
    return (cells.join(block.withColumnRenamed("label", inner), ["matrix_name", inner])
            .groupBy("matrix_name", F.col(outer).alias("label")).agg(*sums)
            .select("matrix_name", "label", F.array(*[f"v{i}" for i in range(width)]).alias("vector")).checkpoint())


def singular_vectors(cells: DataFrame, rank: int = 5, spare: int = 10, turns: int = 6) -> DataFrame:
    """``(matrix_name, component, singular_value, side, label, weight)`` of every matrix.

    ``cells`` has ``matrix_name, row_id, col_id`` and a numeric ``val``; repeated cells add up.
    ``component`` counts from 1, largest singular value first; ``side`` is ``row`` or ``col``.
    The sum over components of value, row weight and column weight is the matrix's best
    approximation of that ``rank``.  A matrix of lower rank has fewer components, one of zeros none.
    The block starts from digests of the labels, so a rerun gives the same vectors but for rounding.
    Where singular values are nearly equal, their vectors may mix, which approximates the matrix as
    well; ``spare`` extra vectors and more ``turns`` tell them apart.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    width = rank + spare
    cells = (cells.groupBy("matrix_name", "row_id", "col_id").agg(F.sum("val").alias("val"))
             .filter("val != 0").checkpoint())
    signs = F.array(*[(F.shiftrightunsigned(F.xxhash64("label", F.lit(i)), 63) * 2 - 1).cast("double") for i in range(width)])
    across = cells.select("matrix_name", F.col("col_id").alias("label")).distinct().withColumn("vector", signs)
    for _ in range(turns):
        down = _product(cells, across, "col_id", "row_id", width)
        down = _turned(down, _main_directions(down), unit=True).checkpoint()
        across = _product(cells, down, "row_id", "col_id", width)
        found = _main_directions(across).checkpoint()
        across = _turned(across, found, unit=True).checkpoint()
    # The last product is the matrix seen from the rows' vectors, so its directions are the matrix's own.
    sides = (_turned(down, found, unit=False).withColumn("side", F.lit("row"))
             .unionByName(across.withColumn("side", F.lit("col"))))
    weights = sides.select("matrix_name", "side", "label", F.posexplode(F.slice("vector", 1, rank)).alias("at", "weight"))
    return weights.join(found.select("matrix_name", "sizes"), "matrix_name").select(
        "matrix_name", (F.col("at") + 1).alias("component"), F.get("sizes", "at").alias("singular_value"), "side", "label", "weight")
