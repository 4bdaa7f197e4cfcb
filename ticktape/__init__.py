"""ticktape: end-of-day processing of exchange trades and quotes on Apache Spark.

The package turns raw exchange feed lines into a typed event table, keeps the
latest version of every corrected record in date-partitioned end-of-day tables,
and enriches every quote with the latest trade price, a trailing moving average
and its movement against the prior trading day's close.

Layout:

* ``functions`` - column expressions (feed parsing, spreads, price movement).
* ``sources``   - readers and writers for feed lines, landing and end-of-day tables.
* ``operators`` - DataFrame -> DataFrame building blocks (corrections, windows,
  as-of matching, calendars, data-quality checks).
* ``plans``     - whole batch jobs and reports composed from the operators.
* ``streaming`` - Structured Streaming versions of the ingest, correction and
  analytics jobs.
"""

__version__ = "0.1.0"
