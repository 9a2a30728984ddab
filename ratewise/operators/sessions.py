"""Sessions: runs of a subscriber's traffic records without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_COLUMNS = ["phone", "started_at", "ended_at", "records", "up_total", "down_total"]
GAP_MINUTES = 30


def join_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES, within: list[str] | None = None) -> DataFrame:
    """Join sessions of a phone that overlap or lie at most ``gap_minutes`` apart.

    Joining is associative, so sessions may be built from parts in any order.  ``within``
    names columns besides the phone across which sessions are not joined yet.
    """
    keys = ["phone", *(within or [])]
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    so_far = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("started_at") - F.unix_micros(so_far)
    starts = F.when(pause <= gap_minutes * 60_000_000, 0).otherwise(1)
    numbered = sessions.withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("records").alias("records"),
        F.sum("up_total").alias("up_total"), F.sum("down_total").alias("down_total")).select(*SESSION_COLUMNS)


def sessions_of(records: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``phone, started_at, ended_at, records, up_total, down_total`` of every session.

    A record belongs to the session of the record before it if it was reported at most
    ``gap_minutes`` later.  Each day's records are joined first, so that a phone with very
    many records is spread over tasks and only its sessions of each day meet.
    """
    single = records.select("phone", F.col("reported_at").alias("started_at"), F.col("reported_at").alias("ended_at"),
                            F.lit(1).cast("bigint").alias("records"), F.col("up_flow").alias("up_total"),
                            F.col("down_flow").alias("down_total"), F.to_date("reported_at").alias("_day"))
    return join_sessions(join_sessions(single, gap_minutes, ["_day"]), gap_minutes)
