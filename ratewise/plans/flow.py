"""Jobs over traffic records (``flow_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import flow as fl
from ratewise.operators.sessions import sessions_of
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table
from ratewise.sources.text_files import write_lines

FLOW_TOTAL_JOB_SQL = "SELECT record_id, up_flow, down_flow, up_flow + down_flow AS sum_flow FROM flow_records"

FLOW_BY_PHONE_SQL = """
SELECT phone, count(*) AS records, sum(up_flow) AS up_total, sum(down_flow) AS down_total,
       sum(up_flow + down_flow) AS sum_total FROM flow_records GROUP BY phone
"""

TOP_HOSTS_BY_TRAFFIC_SQL = r"""
WITH h AS (
  SELECT lower(regexp_replace(host, '^\s+|\s+$', '', 'g')) AS host,
         coalesce(sum(up_flow + down_flow), 0) AS total_bytes, count(*) AS records
  FROM flow_records WHERE host IS NOT NULL GROUP BY 1)
SELECT host, total_bytes, records, CAST(row_number() OVER (ORDER BY total_bytes DESC, host) AS INTEGER) AS rank
FROM h QUALIFY rank <= 20
"""

TRAFFIC_SESSIONS_SQL = """
WITH r AS (SELECT *, reported_at - lag(reported_at) OVER (PARTITION BY phone ORDER BY reported_at) <= INTERVAL 30 MINUTE AS goes_on FROM flow_records),
     s AS (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY phone ORDER BY reported_at) AS n FROM r)
SELECT phone, min(reported_at) AS started_at, max(reported_at) AS ended_at, count(*) AS records,
       CAST(sum(up_flow) AS BIGINT) AS up_total, CAST(sum(down_flow) AS BIGINT) AS down_total
FROM s GROUP BY phone, n
"""

HOURLY_FLOW_TOTALS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, reported_at) AS hour_start, count(*) AS records,
       sum(up_flow) AS up_total, sum(down_flow) AS down_total FROM flow_records GROUP BY 1
"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records")


def write_flow_totals(records: DataFrame, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``up<TAB>down<TAB>sum`` lines for records with both flows present.

    Returns every record with its derived total (NULL where a flow is missing).
    """
    totals = fl.flow_total(records.select("record_id", "up_flow", "down_flow"))
    complete = totals.filter(F.col("up_flow").isNotNull() & F.col("down_flow").isNotNull())
    write_lines(complete, out, fl.render_flow(), mode=mode)
    return totals


def flow_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record totals; complete records written as ``up<TAB>down<TAB>sum`` text."""
    return write_flow_totals(_records(spark, data_dir), scratch_dir(spark, "flow-totals"))


def flow_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone: records and upstream, downstream and complete-record totals."""
    return fl.flow_by_phone(_records(spark, data_dir))


def traffic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's records grouped into sessions at pauses of more than 30 minutes."""
    return sessions_of(read_table(spark, data_dir, "flow_records"))


def top_hosts_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 hosts with the most bytes, ranked."""
    return fl.top_hosts(_records(spark, data_dir))


def hourly_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and byte totals per UTC hour of report time."""
    return fl.hourly_flow_totals(_records(spark, data_dir))


def flow_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of record bytes per host."""
    return fl.flow_quantiles_approx(_records(spark, data_dir))


def traffic_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours at which a host's traffic level shifts, with the level on both sides."""
    return fl.traffic_shifts(_records(spark, data_dir))
