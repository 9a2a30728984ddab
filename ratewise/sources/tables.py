"""Named Parquet tables of the rating service.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown: a job that uses
two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "movies", "ratings", "rating_lines", "vector_lines", "text_lines",
    "matrix_lines", "flow_records", "target_users", "new_movies", "panel_ratings",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
