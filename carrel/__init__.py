"""carrel: batch and streaming analytics on Spark for a cloud-billing warehouse,
retail order lines, raw delimited exports, text corpora, a transit timetable and
taxi trips.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation; nothing is collected to the driver.

Layout:

* ``carrel.sources``   - table loading, text/CSV/pipe readers, raw export parsing, sinks
* ``carrel.functions`` - column expressions: tokenizers, label cleaning, amounts
* ``carrel.operators`` - reusable relational building blocks (rollups, top-k,
  grid star join, heavy hitters)
* ``carrel.plans``     - the queries, grouped by subject
* ``carrel.streaming`` - restartable Structured Streaming versions of the counts
"""

__version__ = "0.1.0"
