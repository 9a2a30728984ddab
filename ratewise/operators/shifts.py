"""Change points: moments at which the level of a series shifts.

Binary segmentation: a series is split where two levels describe it best, then each part is
split again until no split is worth it.  With running sums at hand the gain of a split needs
only its own row and its segment's ends, so all series are searched at once, one round for
each depth of splits, and a segment's candidates are compared before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import ensure_checkpoint_dir


def _spread(n: Column, total: Column, squares: Column) -> Column:
    """Squared distances of ``n`` values from their mean."""
    return squares - total * total / n


def level_shifts(points: DataFrame, penalty: float = 3.0, shortest: int = 24) -> DataFrame:
    """``(series, at, before, after)``: where each series shifts, and its mean level on both sides.

    ``points`` has ``series``, ``at`` and a numeric ``level``, one row for each of both; rows
    without a level are left out.  ``at`` is the first point of the new level, and the levels
    are means up to the neighbouring shifts.

    A split must leave ``shortest`` points on each side and lower the squared distances from the
    mean by more than ``penalty`` times the logarithm of the series' length times the variance
    that remains in the segment.  Of equal splits the earliest counts.
    """
    ensure_checkpoint_dir(points.sparkSession)
    so_far = Window.partitionBy("series").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("series")
    # Levels are taken from the series' mean, which keeps the running sums of squares small.
    centred = (points.filter(F.col("level").isNotNull())
               .withColumn("mean", F.avg("level").over(whole)).withColumn("level", F.col("level") - F.col("mean")))
    # ``here`` sums up the points before a row, which end the old level if it starts a new one.
    here = F.struct((F.count("level").over(so_far) - 1).alias("n"), (F.sum("level").over(so_far) - F.col("level")).alias("total"),
                    (F.sum(F.col("level") * F.col("level")).over(so_far) - F.col("level") * F.col("level")).alias("squares"))
    end = F.struct(F.count("level").over(whole).alias("n"), F.sum("level").over(whole).alias("total"),
                   F.sum(F.col("level") * F.col("level")).over(whole).alias("squares"))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("total"), F.lit(0.0).alias("squares"))
    rows = centred.select("series", "at", "mean", here.alias("here"), start.alias("start"), end.alias("end")).checkpoint()
    series = rows.groupBy("series").agg(F.any_value("mean").alias("mean"), F.any_value("end").alias("last"))

    def between(a: str, b: str) -> Column:
        return _spread(*[F.col(f"{b}.{part}") - F.col(f"{a}.{part}") for part in ("n", "total", "squares")])

    found = rows.select("series", "at", "here").limit(0)
    open_rows = rows.withColumn("length", F.col("end.n"))
    while True:
        fits = (F.col("here.n") - F.col("start.n") >= shortest) & (F.col("end.n") - F.col("here.n") >= shortest)
        left = between("start", "here") + between("here", "end")
        best = (open_rows.filter(fits).withColumn("left", left)
                .groupBy("series", F.col("start.n").alias("first"))
                .agg(F.min(F.struct("left", "at", "here")).alias("best"), F.any_value(between("start", "end")).alias("spread"),
                     F.any_value("length").alias("length"), F.any_value(F.col("end.n") - F.col("start.n")).alias("n")))
        noise = F.greatest(F.col("best.left"), F.lit(0.0)) / F.col("n")
        gain = F.col("spread") - F.col("best.left")
        # Rounding alone must not split a constant series.
        worth = (gain > penalty * F.ln("length") * noise) & (gain > 1e-9 * F.col("n"))
        splits = best.filter(worth).select("series", "first", F.col("best.at").alias("split_at"), F.col("best.here").alias("split")).checkpoint()
        if splits.isEmpty():
            break
        found = found.union(splits.select("series", "split_at", "split"))
        after = F.col("at") >= F.col("split_at")
        open_rows = (open_rows.withColumn("first", F.col("start.n")).join(splits, ["series", "first"])
                     .select("series", "at", "here", "length", F.when(after, F.col("split")).otherwise(F.col("start")).alias("start"),
                             F.when(after, F.col("end")).otherwise(F.col("split")).alias("end")).checkpoint())
    in_order = Window.partitionBy("series").orderBy("at")
    ends = (found.join(series, "series")
            .withColumn("start", F.coalesce(F.lag("here").over(in_order), start))
            .withColumn("end", F.coalesce(F.lead("here").over(in_order), F.col("last"))))

    def level(a: str, b: str) -> Column:
        return F.col("mean") + (F.col(f"{b}.total") - F.col(f"{a}.total")) / (F.col(f"{b}.n") - F.col(f"{a}.n"))

    return ends.select("series", "at", level("start", "here").alias("before"), level("here", "end").alias("after"))
