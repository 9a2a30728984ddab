"""Traffic records: bytes up, bytes down and their total.

A record's total is always derived from its two flows (never stored), NULL when
either flow is NULL.  Sums run in 64-bit with ANSI overflow checks, so a corrupt
flow fails loudly instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.labels import normalise_label
from ratewise.functions.timeparts import utc_hour_start
from ratewise.operators.ordering import top_k
from ratewise.operators.shifts import level_shifts


def flow_total(records: DataFrame, up_col: str = "up_flow", down_col: str = "down_flow") -> DataFrame:
    """Add ``sum_flow = up + down`` (NULL if either is NULL)."""
    return records.withColumn("sum_flow", F.col(up_col) + F.col(down_col))


def render_flow(up_col: str = "up_flow", down_col: str = "down_flow", sum_col: str = "sum_flow"):
    """``up<TAB>down<TAB>sum`` text of a record."""
    return F.concat_ws("\t", F.col(up_col).cast("string"), F.col(down_col).cast("string"),
                       F.col(sum_col).cast("string"))


def flow_by_phone(records: DataFrame) -> DataFrame:
    """Per phone: records, up and down totals, and the total over complete records."""
    both = F.col("up_flow") + F.col("down_flow")
    return records.groupBy("phone").agg(
        F.count(F.lit(1)).alias("records"), F.sum("up_flow").alias("up_total"),
        F.sum("down_flow").alias("down_total"), F.sum(both).alias("sum_total"))


def host_traffic(records: DataFrame) -> DataFrame:
    """Per normalised host: total bytes of complete records (0 if none) and records."""
    both = F.col("up_flow") + F.col("down_flow")
    return (records.filter(F.col("host").isNotNull())
            .groupBy(normalise_label("host").alias("host"))
            .agg(F.coalesce(F.sum(both), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.count(F.lit(1)).alias("records")))


def top_hosts(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most bytes, ties by host name, ranked 1..k."""
    return top_k(host_traffic(records), k, [F.desc("total_bytes"), F.asc("host")], "rank").select(
        "host", "total_bytes", "records", "rank")


def hourly_flow_totals(records: DataFrame) -> DataFrame:
    """Per UTC hour of report time: records and up and down totals."""
    return records.groupBy(utc_hour_start("reported_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("up_flow").alias("up_total"),
        F.sum("down_flow").alias("down_total"))


def flow_quantiles_approx(records: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per normalised host: approximate 50th, 90th and 99th percentile of the total.

    Rank error about ``n / accuracy`` per host, from mergeable per-task sketches.
    """
    complete = records.filter(F.col("host").isNotNull() & F.col("up_flow").isNotNull()
                              & F.col("down_flow").isNotNull())
    q = F.percentile_approx(F.col("up_flow") + F.col("down_flow"), [0.5, 0.9, 0.99], accuracy)
    per_host = complete.groupBy(normalise_label("host").alias("host")).agg(q.alias("_q"))
    return per_host.select("host", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                           F.col("_q")[2].alias("p99"))


def traffic_shifts(records: DataFrame) -> DataFrame:
    """``(host, shifted_at, bytes_before, bytes_after)``: hours at which a normalised host's traffic level shifts.

    The level is the typical (geometric mean) number of bytes in an hour, over the hours with
    complete records, so a single huge transfer doesn't count as a shift.  Negative flows count as none.
    """
    size = F.greatest(F.col("up_flow") + F.col("down_flow"), F.lit(0))
    hours = (records.filter(F.col("host").isNotNull() & F.col("up_flow").isNotNull() & F.col("down_flow").isNotNull())
             .groupBy(normalise_label("host").alias("series"), utc_hour_start("reported_at").alias("at"))
             .agg(F.log1p(F.sum(size)).alias("level")))
    return level_shifts(hours).select(F.col("series").alias("host"), F.col("at").alias("shifted_at"),
                                      F.expm1("before").alias("bytes_before"), F.expm1("after").alias("bytes_after"))
