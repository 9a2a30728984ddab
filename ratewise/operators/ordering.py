"""Global positions without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row into a single
partition.  Here the rows are range-partitioned and sorted inside each partition,
the partition ids and in-partition offsets are fixed by a reliable checkpoint, and
each partition's starting position comes from a table with one row per partition,
whose size is bounded by the partition count and is therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import ensure_checkpoint_dir


def with_positions(df: DataFrame, order_by: list, pos_col: str = "pos",
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row in ``order_by`` order.

    ``order_by`` holds column names or sort expressions (``F.desc(...)``).  Ties get
    distinct, arbitrary positions, so order on a unique key for a stable result.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(pos_col, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_part", "_mono", "_offset"))


def top_k(df: DataFrame, k: int, order_by: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with a 1-based ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of at
    most ``k`` rows per partition, so only the kept rows ever meet in one task.
    """
    kept = df.orderBy(*order_by).limit(k)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_k_per_group(df: DataFrame, group: list, k: int, order_by: list,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k.

    Spark inserts a partial group limit before the shuffle for this pattern, so at
    most ``k`` rows per group and input partition are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int")))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a global ``agg``) to every row.

    The one-row frame is broadcast and joined on a constant key, an equi-join, so
    no Cartesian product is planned.  Its size is one row by construction.
    """
    key = "_totals_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(totals.withColumn(key, F.lit(1))), key).drop(key))
