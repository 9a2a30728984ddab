"""Heavy hitters in bounded memory (Misra-Gries summaries).

Each task counts its rows in at most ``2 k`` counters and those of one Arrow batch.  Where
there are more, the ``(k+1)``-th largest count is taken off all of them and the used-up ones
are dropped.  What was taken off is added again in the end, so a value that was never
dropped has its exact count.  Any other count is off by at most what was taken off, which is
at most ``n / (k + 1)`` for ``n`` rows, since each cut removes that much from ``k + 1`` values.
Summaries add up (Agarwal et al., "Mergeable Summaries", PODS 2012), and so do these bounds.
One pass over the rows is enough, and no value's rows are ever gathered in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ordering import attach_totals
from ratewise.session import ensure_checkpoint_dir


def _cut(counts: Counter, k: int) -> tuple[Counter, int]:
    """At most ``k`` of the counters, lowered by the largest count beyond them, and that count."""
    least = int(np.partition(np.fromiter(counts.values(), "int64", len(counts)), -k - 1)[-k - 1])
    return Counter({value: n - least for value, n in counts.items() if n > least}), least


def _summarize(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, taken, total = Counter(), 0, 0
        for batch in batches:
            total += batch.num_rows
            values, sizes = batch.column(0).drop_null().value_counts().flatten()
            counts.update(dict(zip(values.to_pylist(), sizes.to_pylist())))
            if len(counts) > 2 * k:
                counts, least = _cut(counts, k)
                taken += least
        if len(counts) > k:
            counts, least = _cut(counts, k)
            taken += least
        yield pa.RecordBatch.from_arrays(
            [pa.array([*counts, None], pa.string()), pa.array([*(n + taken for n in counts.values()), 0], pa.int64()),
             pa.array([0] * len(counts) + [total], pa.int64())], ["value", "n", "total"])
    return run


def frequent_items(df: DataFrame, col: str, support: float, est_col: str = "est_cnt",
                   counters: int | None = None) -> DataFrame:
    """Values whose count is at least ``support`` of all rows, with their estimated counts.

    Values below ``support / 2`` of all rows are never reported; values between the
    two bounds are reported when their estimate is at least the midpoint.  With the default
    number of ``counters`` an estimate is within ``support / 40`` of all rows, which is less
    than 4% of any reported count.  Returns ``(col, est_col)``, the estimate as a double.
    """
    k = counters or math.ceil(40 / support)
    ensure_checkpoint_dir(df.sparkSession)
    summaries = (df.select(F.col(col).cast("string").alias("value"))
                 .mapInArrow(_summarize(k), "value string, n long, total long").checkpoint())
    totals = summaries.agg(F.sum("total").alias("_rows"))
    merged = summaries.filter(F.col("value").isNotNull()).groupBy("value").agg(F.sum("n").alias("n"))
    return (attach_totals(merged, totals).filter(F.col("n") >= F.lit(0.75 * support) * F.col("_rows"))
            .select(F.col("value").alias(col), F.col("n").cast("double").alias(est_col)))
