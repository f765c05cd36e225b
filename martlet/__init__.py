"""martlet: a retail loyalty data mart built from Spark DataFrame jobs.

Feeds (transaction extracts, receipt drops, consumer profile extracts and
address documents) are landed as Parquet partitioned by load date, then turned
into a registration dimension, a child dimension and a retail transaction fact,
plus audits, analytics and streaming variants of the same work.

Sub-packages:

* ``functions`` - column expressions shared by every job (lenient integer
  reading, item counting, code normalisation, lenient dates).
* ``sources`` - readers and writers chosen by kind (JDBC, delimited text, JSON,
  document collections, staged Parquet, warehouse tables) and the raw drop-line
  parser.
* ``operators`` - reusable DataFrame operators (latest version per key,
  skew-safe running aggregates, connected components, pair counting).
* ``plans`` - the jobs and queries themselves.
* ``streaming`` - Structured Streaming versions of staging, de-duplication,
  windowed aggregation, member state and the fact.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
