"""Assignment of rows to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a table of
shard positions.  When a shard is appended, each key either stays or moves to the new
shard, and only the share of keys that the new shard needs moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ratewise.llm.rows import free_name


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards - 1`` of each 64-bit key.

    A key jumps forward through the shard counts at which it would have moved; the last
    jump that stays below ``shards`` names its shard.  All keys jump together, and the
    number of jumps grows with the logarithm of ``shards``.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    target = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column expression: shard of each key, which may be of any type; nulls share one shard."""
    @F.pandas_udf("int")
    def jumped(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards).astype(np.int32))

    return jumped(F.xxhash64(key))


def write_shards(rows: DataFrame, path: str, key_column: str, shards: int) -> StructType:
    """Write all rows and columns as one folder of Parquet files per shard (``shard=<n>``).

    Spark sizes the files: a large shard becomes many files, a small one is not split.  An
    existing ``path`` is refused.  If ``rows`` has a column ``shard`` of its own, the folders
    are named ``shard_`` instead.  Returns the schema to read the shards with; an empty table
    leaves no files, and reads back empty.
    """
    shard = free_name(rows, "shard")
    (rows.withColumn(shard, shard_of(F.col(key_column), shards)).hint("rebalance", shard)
     .write.partitionBy(shard).parquet(path))
    return StructType([*rows.schema.fields, StructField(shard, IntegerType())])


def read_shards(spark: SparkSession, path: str, schema: StructType, columns: list[Column] | None = None) -> DataFrame:
    """The rows written by :func:`write_shards`, then the shard column and ``slot``.

    ``columns`` are expressions over the stored columns, all columns by default.  Numbering
    shuffles what they return, so leave long texts out where their digest is enough.
    ``slot`` counts the rows of a shard from 0 without gaps: files in order of their name,
    rows in order within the file.  It gets a trailing ``_`` if the rows had such a column.
    """
    stored = spark.read.schema(schema).parquet(path)
    shard = stored.columns[-1]
    chosen = stored.select(*(columns if columns is not None else stored.columns[:-1]))
    names = chosen.columns
    file, row, first, slot = (free_name(chosen, c) for c in ("file", "row", "first_slot", "slot"))
    placed = stored.select(*(columns if columns is not None else names), shard,
                           F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    sizes = placed.groupBy(shard, file).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(shard).orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(file, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(first))
    return placed.join(firsts, file).select(*names, shard, (F.col(first) + F.col(row)).alias(slot))
