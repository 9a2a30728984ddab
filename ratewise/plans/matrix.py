"""Jobs over sparse matrices stored as text (``matrix_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.parsing import render_double, strict_double
from ratewise.operators import matrix as mx
from ratewise.operators.factors import singular_vectors
from ratewise.operators.ordering import with_positions
from ratewise.session import scratch_dir
from ratewise.sources.matrix_text import matrix_cells, matrix_errors
from ratewise.sources.tables import read_table
from ratewise.sources.text_files import refuse_existing

# Cells of valid matrix lines in SQL, with the malformed-line rules.
MATRIX_PARSE_SQL = r"""
WITH l AS (
  SELECT line_id, matrix_name, line,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM matrix_lines),
c AS (
  SELECT *, CASE WHEN f[2] IS NULL OR regexp_replace(f[2], ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(f[2], ',+$', ''), ',') END AS cells FROM l),
p AS (
  SELECT *, list_transform(cells, lambda x: CASE WHEN regexp_replace(x, '_+$', '') = '' THEN []::VARCHAR[]
                                            ELSE string_split(regexp_replace(x, '_+$', ''), '_') END) AS parts
  FROM c)
SELECT line_id, matrix_name, f[1] AS row_id, parts,
       CASE WHEN strpos(line, chr(9)) = 0 THEN 'no_tab' WHEN len(cells) < 1 THEN 'no_cells'
            WHEN len(list_filter(parts, lambda x: len(x) < 2)) > 0 THEN 'bad_cell' END AS reason
FROM p
"""

LOAD_SPARSE_MATRIX_SQL = f"""
SELECT matrix_name, row_id, p[1] AS col_id, p[2] AS val
FROM (SELECT matrix_name, row_id, unnest(parts) AS p FROM ({MATRIX_PARSE_SQL}) WHERE reason IS NULL)
"""

MATRIX_LINE_ERRORS_SQL = f"SELECT line_id, matrix_name, reason FROM ({MATRIX_PARSE_SQL}) WHERE reason IS NOT NULL"

MATRIX_STATS_SQL = f"""
SELECT matrix_name, count(DISTINCT row_id) AS n_rows, count(DISTINCT col_id) AS n_cols, count(*) AS n_cells
FROM ({LOAD_SPARSE_MATRIX_SQL}) GROUP BY matrix_name
"""

MATRIX_ROWS_SQL = f"""
SELECT matrix_name, row_id, list({{'col_id': col_id, 'val': val}} ORDER BY encode(col_id), encode(val)) AS cells
FROM ({LOAD_SPARSE_MATRIX_SQL}) GROUP BY matrix_name, row_id
"""

MATRIX_TRANSPOSE_JOB_SQL = f"""
SELECT matrix_name, col_id AS row_id,
       string_agg(row_id || '_' || val, ',' ORDER BY encode(row_id), encode(val)) AS cells
FROM ({LOAD_SPARSE_MATRIX_SQL}) GROUP BY matrix_name, col_id
"""

MATRIX_MULTIPLY_JOB_SQL = rf"""
WITH v AS (SELECT * FROM ({MATRIX_PARSE_SQL}) WHERE reason IS NULL AND len(list_filter(parts, lambda x:
             NOT regexp_full_match(x[2], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))) = 0),
     c AS (SELECT matrix_name, row_id, p[1] AS col_id, CAST(trim(p[2]) AS DOUBLE) AS val
           FROM (SELECT matrix_name, row_id, unnest(parts) AS p FROM v)),
     n AS (SELECT matrix_name AS left_name, lead(matrix_name) OVER (ORDER BY encode(matrix_name)) AS right_name
           FROM (SELECT DISTINCT matrix_name FROM c))
SELECT left_name, right_name, l.row_id, r.col_id, sum(l.val * r.val) AS val
FROM n JOIN c l ON l.matrix_name = left_name JOIN c r ON r.matrix_name = right_name AND r.row_id = l.col_id
GROUP BY ALL
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_lines")


def load_sparse_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per listed cell of every valid matrix line."""
    return matrix_cells(_lines(spark, data_dir))


def matrix_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed matrix line with its reason."""
    return matrix_errors(_lines(spark, data_dir))


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matrix: distinct row labels, column labels and listed cells."""
    return mx.matrix_stats(matrix_cells(_lines(spark, data_dir)))


def write_matrix_text(rows: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write ``row<TAB>col_val,...`` lines, one folder per matrix, rows in label order."""
    text = rows.select("matrix_name", "row_id",
                       F.concat(F.col("row_id"), F.lit("\t"), mx.render_cells("cells")).alias("value"))
    (text.repartitionByRange("matrix_name", "row_id").sortWithinPartitions("matrix_name", "row_id")
     .select("matrix_name", "value").write.mode(mode).partitionBy("matrix_name").text(out))


def read_matrix_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read matrix text written by :func:`write_matrix_text` as ``(matrix_name, row_id, cells)``."""
    raw = spark.read.schema("value string, matrix_name string").text(folder)
    tab = F.locate("\t", "value")
    return raw.select("matrix_name", F.substring("value", 1, tab - 1).alias("row_id"),
                      F.substr(F.col("value"), tab + 1).alias("cells"))


def normalise_matrix_text(lines: DataFrame, out: str, errors_out: str) -> DataFrame:
    """Gather every cell of each row label into one sorted row and write it as text.

    Malformed lines are set aside in ``errors_out`` with their reason.
    Returns the typed rows ``(matrix_name, row_id, cells)``.
    """
    refuse_existing(lines.sparkSession, out)
    matrix_errors(lines).write.mode("errorifexists").parquet(errors_out)
    rows = mx.matrix_rows(matrix_cells(lines))
    write_matrix_text(rows, out, mode="errorifexists")
    return rows


def matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted row of cells per row label, also written as matrix text."""
    root = scratch_dir(spark, "matrix-rows")
    return normalise_matrix_text(_lines(spark, data_dir), f"{root}/rows", f"{root}/errors")


def transpose_matrix_text(lines: DataFrame, out: str, errors_out: str) -> DataFrame:
    """The sparse-matrix job: write each matrix transposed, one line per column.

    Malformed lines are set aside with their reason; the job fails without writing
    if ``out`` exists.  Returns the written rows read back as
    ``(matrix_name, row_id, cells)`` with ``cells`` the rendered text.
    """
    refuse_existing(lines.sparkSession, out)
    matrix_errors(lines).write.mode("errorifexists").parquet(errors_out)
    rows = mx.matrix_rows(mx.transpose(matrix_cells(lines)))
    write_matrix_text(rows, out, mode="errorifexists")
    return read_matrix_text(lines.sparkSession, out)


def matrix_transpose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix transposed and written as text, one line per column."""
    root = scratch_dir(spark, "transpose")
    return transpose_matrix_text(_lines(spark, data_dir), f"{root}/transposed", f"{root}/errors")


def multiply_matrix_text(lines: DataFrame, out: str, errors_out: str) -> DataFrame:
    """Multiply each matrix by the next one in order of their names and write the products.

    A product is matrix text in a folder of its own, named by its two factors.  Malformed
    lines, also those with a value that is no number, are set aside with their reason; the
    job fails without writing if ``out`` exists.  Returns the products' cells.
    """
    refuse_existing(lines.sparkSession, out)
    matrix_errors(lines, numeric=True).write.mode("errorifexists").parquet(errors_out)
    cells = matrix_cells(lines, numeric=True).withColumn("val", strict_double("val"))
    names = with_positions(cells.select("matrix_name").distinct(), ["matrix_name"])
    pairs = names.select(F.col("matrix_name").alias("left_name"), (F.col("pos") + 1).alias("pos")).join(
        names.withColumnRenamed("matrix_name", "right_name"), "pos").drop("pos")
    products = mx.multiply(cells, pairs).checkpoint()
    text = (products.withColumn("val", render_double("val")).groupBy("left_name", "right_name", "row_id")
            .agg(F.sort_array(F.collect_list(F.struct("col_id", "val"))).alias("cells"))
            .select("left_name", "right_name", "row_id", F.concat("row_id", F.lit("\t"), mx.render_cells("cells")).alias("value")))
    order = ["left_name", "right_name", "row_id"]
    (text.repartitionByRange(*order).sortWithinPartitions(*order).drop("row_id")
     .write.partitionBy("left_name", "right_name").text(out))
    return products


def matrix_multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of neighbouring matrices, written as matrix text."""
    root = scratch_dir(spark, "products")
    return multiply_matrix_text(_lines(spark, data_dir), f"{root}/products", f"{root}/errors")


def matrix_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five leading singular vectors of every matrix: what its rows and columns have in common.

    Lines with a value that is no number are left out, as in :func:`matrix_multiply_job`.
    """
    return singular_vectors(matrix_cells(_lines(spark, data_dir), numeric=True).withColumn("val", strict_double("val")))
