"""Spark-native market-data lake.

Operators are plain functions from DataFrames to DataFrames, so every security and
every day is handled in one distributed job:

* ``functions``  - column expressions (date parsing, NaN handling, key cleaning, venue rules)
* ``sources``    - vendor tables with declared schemas, the partitioned lake, sinks, file scans
* ``operators``  - adjusted prices, calendars, indices, screens, load-log state, gap reports,
                   merges and quality checks
* ``plans``      - end-to-end jobs: each reads a lake root, runs operators, writes what it
                   must write and returns the result as a DataFrame
* ``streaming``  - Structured Streaming versions of the landing jobs
"""

from marketspark.session import build_session, cluster_conf, scratch_root

__all__ = ["build_session", "cluster_conf", "scratch_root"]
