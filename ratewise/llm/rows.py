"""Keys that identify a document's row or text, shared by the corpus operators.

A null text counts as an empty text everywhere in this package.  Rows are matched by
(id, SHA-256 of the text), so repeated ids with different texts stay apart and null ids
match each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import scratch_dir


def whole_text(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_digest(column: str = "text") -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(whole_text(column), 256)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def _id_key(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def keep_rows(docs: DataFrame, kept: DataFrame, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (``id_column``, ``text_sha256``), each once.

    All columns of ``docs`` are returned unchanged.  Rows repeated in both id and text
    count as one row.
    """
    row, digest = free_name(docs, "row_key"), free_name(docs, "row_digest")
    wanted = kept.select(_id_key(id_column).alias(row), F.col("text_sha256").alias(digest))
    return (docs.withColumns({row: _id_key(id_column), digest: text_digest(text_column)})
            .join(wanted, [row, digest], "left_semi")
            .dropDuplicates([row, digest])
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Besides cutting the lineage, this forgets how the rows are partitioned.  A join then
    shuffles both sides, and only then can Spark split a key that has very many rows.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
