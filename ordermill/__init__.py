"""ordermill: a layered order warehouse on Apache Spark.

Orders are extracted from operational tables and exported files (by bookmark,
day window, id chunk or high watermark), cleaned into a detail layer, rolled up
into daily summaries, checked for quality, and moved as JSON messages with
Structured Streaming.  Every job is a plan of DataFrame operations, so Catalyst
prunes columns, pushes filters into the scan and picks the physical strategy.

Subpackages:
    functions  column expressions (amount rule, wall-clock time, JSON messages)
    sources    readers and writers (Parquet tables, catalog, JDBC, topic capture)
    operators  DataFrame -> DataFrame transforms (extraction, summaries, quality)
    plans      end-to-end jobs over a folder of tables, with run log and sinks
    streaming  Structured Streaming jobs over the order topic
"""

__version__ = "0.1.0"
