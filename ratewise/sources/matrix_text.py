"""Sparse matrices as text: ``row<TAB>col_value,col_value,...`` lines.

Labels and values are opaque text: ``1`` and ``01`` are different labels and
``1.50`` stays ``1.50``.  A line is split at tabs (field 1 the row label, field 2
the cell list, further fields ignored); the cell list at commas and each cell at
``_`` (part 1 the column label, part 2 the value, further parts ignored), always
dropping trailing empty parts.  Malformed lines are set aside with a reason
instead of aborting the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.parsing import computed_once, split_fields, strict_double

# Reasons a line is malformed, in the order they are checked.
REASONS = ("no_tab", "no_cells", "bad_cell", "bad_value")


def parse_matrix_lines(lines: DataFrame, numeric: bool = False) -> DataFrame:
    """Add ``row_id``, ``cells`` (list of ``(col_id, val)``) and ``reason`` to each line.

    With ``numeric``, a line with a value that is not a finite decimal number is malformed too.
    """
    staged = lines.withColumn("_f", split_fields(F.col("line"), "\t"))
    staged = staged.withColumn("_c", split_fields(F.get(F.col("_f"), 1), ","))
    parts = F.transform(F.coalesce(F.col("_c"), F.array().cast("array<string>")),
                        lambda c: split_fields(c, "_"))
    staged = staged.withColumn("_p", parts)
    reason = (F.when(~F.col("line").contains("\t"), F.lit("no_tab"))
              .when(F.coalesce(F.size("_c"), F.lit(0)) < 1, F.lit("no_cells"))
              .when(F.exists("_p", lambda p: F.size(p) < 2), F.lit("bad_cell")))
    if numeric:
        reason = reason.when(F.exists("_p", lambda p: strict_double(F.get(p, 1)).isNull()), F.lit("bad_value"))
    cell_structs = F.transform("_p", lambda p: F.struct(F.get(p, 0).alias("col_id"), F.get(p, 1).alias("val")))
    parsed = computed_once(staged, row_id=F.get(F.col("_f"), 0), cells=cell_structs, reason=reason)
    return parsed.drop("_f", "_c", "_p")


def matrix_cells(lines: DataFrame, numeric: bool = False) -> DataFrame:
    """One row per cell of every valid line: ``matrix_name, row_id, col_id, val``."""
    parsed = parse_matrix_lines(lines, numeric).filter(F.col("reason").isNull())
    return parsed.select("matrix_name", "row_id", F.inline("cells"))


def matrix_errors(lines: DataFrame, numeric: bool = False) -> DataFrame:
    """Every malformed line: ``line_id, matrix_name, reason``."""
    parsed = parse_matrix_lines(lines, numeric)
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "matrix_name", "reason")
