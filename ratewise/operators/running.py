"""Running totals by time that stay even when one key holds a large share of all rows.

A window over a key puts all its rows into one task.  Here a key's rows are split by day:
totals within a day come from a window over (key, day), and what earlier days add up to comes
from a window over one row for each of the key's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def sums_before(rows: DataFrame, key: str, time: str, amounts: dict[str, str]) -> DataFrame:
    """``rows`` with a column for each of ``amounts``: the sum of a column over all earlier rows of the key.

    ``amounts`` maps new column names to the columns they sum.  Rows at the same time don't
    count for each other; the first rows of a key have the sum 0.
    """
    micros, day = F.unix_micros(time), F.floor(F.unix_micros(time) / DAY_MICROS).alias("_day")
    days = rows.groupBy(key, day).agg(*[F.sum(c).alias(f"_{name}") for name, c in amounts.items()])
    past = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", *[F.coalesce(F.sum(f"_{n}").over(past), F.lit(0)).alias(f"_{n}") for n in amounts])
    today = Window.partitionBy(key, "_day").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_day", day).withColumns(
        {name: F.coalesce(F.sum(c).over(today), F.lit(0)) for name, c in amounts.items()})
    return (summed.join(carried, [key, "_day"])
            .withColumns({name: F.col(name) + F.col(f"_{name}") for name in amounts})
            .select(*rows.columns, *amounts))
