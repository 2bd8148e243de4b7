"""ovenstat: delivery analytics for a pizza service on Apache Spark.

The library turns the raw tables a delivery service exports (order lines,
courier runs, ratings, a run change feed, couriers and the menu) into a typed
clean layer and answers order, courier, ingredient, pricing and quality
questions about them.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans it and the
same code runs on a laptop or a cluster.

Sub-packages:

* ``sources``   - declared schemas, raw readers and the table store.
* ``functions`` - column expressions: list parsing, measures, rounding, time.
* ``operators`` - reusable table operators: cleaning, lists, merges, quality.
* ``plans``     - the analyses, one function per question.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs``      - ``(spark, data_dir)`` entry points that read the raw files.
"""

__version__ = "0.1.0"
