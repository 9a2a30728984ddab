"""ratewise: batch and streaming analytics for a movie-rating service on Spark.

The library counts words in text files, cleans and summarises rating event logs,
turns ratings into item co-occurrence matrices and item-based recommendations,
transposes sparse matrices stored as text and totals traffic records.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark built-ins, so
Catalyst plans the work and the same code runs on a laptop or a large cluster.

Sub-packages:

- ``functions``: column expressions shared by the operators (field splitting,
  strict number parsing, token rules, number rendering, UTC bucketing).
- ``sources``: readers and writers: Parquet tables, text files, the key/value
  text sink and the keyed upsert table.
- ``operators``: the data work, grouped by domain.
- ``plans``: jobs that read named tables from a data folder, run operators and,
  where the job's purpose is to publish files, write them.
- ``streaming``: Structured Streaming jobs that keep results current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
