"""Per-subscriber traffic totals and sessions from a stream of traffic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import flow as fl
from ratewise.operators.sessions import SESSION_COLUMNS, join_sessions, sessions_of
from ratewise.sources.keyed_table import LIVE, KeyedTable
from ratewise.streaming.common import read_landing, run

RECORD_SCHEMA = ("record_id bigint, phone string, host string, up_flow bigint, down_flow bigint, "
                 "reported_at timestamp")
PHONE_COLUMNS = ["phone", "records", "up_total", "down_total", "sum_total"]


def _replace_phones(old: DataFrame, new: DataFrame) -> DataFrame:
    fresh = new.select(*PHONE_COLUMNS)
    kept = old.join(fresh.select("phone"), "phone", "left_anti").select(*PHONE_COLUMNS)
    return kept.unionByName(fresh).withColumn(LIVE, F.lit(True))


def stream_flow_by_phone(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                         buckets: int = 64, available_now: bool = True) -> KeyedTable:
    """Keep per-phone record counts and byte totals current as records land.

    Totals are held in the streaming state store; each batch replaces the rows of
    the phones it touched with their new totals, so a replayed batch is harmless.
    Out-of-order records count like any other.
    """
    table = KeyedTable(spark, table_path, ["phone"], buckets)
    if not table.exists():
        table.create(spark.createDataFrame(
            [], "phone string, records bigint, up_total bigint, down_total bigint, sum_total bigint"))
    totals = fl.flow_by_phone(read_landing(spark, landing, RECORD_SCHEMA))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, _replace_phones, batch_id)

    run(totals, publish, checkpoint, "update", available_now=available_now)
    return table


def _join_sessions(old: DataFrame, new: DataFrame) -> DataFrame:
    parts = old.select(*SESSION_COLUMNS).unionByName(new.select(*SESSION_COLUMNS))
    return join_sessions(parts).withColumn(LIVE, F.lit(True))


def stream_traffic_sessions(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                            buckets: int = 64, available_now: bool = True) -> KeyedTable:
    """Keep a table of every phone's sessions right as records land, however late.

    A batch's records are grouped into sessions first and then joined with the stored ones
    of their phones, so a late record extends a session or closes the gap between two.  The
    table remembers which batches it took in, so a repeated batch counts once.
    """
    table = KeyedTable(spark, table_path, ["phone"], buckets)
    if not table.exists():
        table.create(spark.createDataFrame([], "phone string, started_at timestamp, ended_at timestamp, records bigint, "
                                               "up_total bigint, down_total bigint"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.apply(sessions_of(batch), _join_sessions, batch_id)

    run(read_landing(spark, landing, RECORD_SCHEMA), publish, checkpoint, "append", available_now=available_now)
    return table
