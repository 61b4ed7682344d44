"""grist: batch and streaming jobs for text, tracking logs, delimited exports,
staff tables and a versioned wide-column cell store, written as Spark
DataFrame plans.

Sub-packages:

* ``grist.functions`` - column expressions (field splitting with dropped
  trailing empties, whitespace and integer rules, case conversion, the
  31-multiplier string hash).
* ``grist.sources`` - readers and writers (text lines, Parquet tables, JDBC,
  key/value text output, replace-on-rerun tables).
* ``grist.operators`` - reusable DataFrame operators (record routing and
  validation, joins, aggregates, sketches, ordering, versioned cells).
* ``grist.plans`` - the named queries, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``grist.streaming`` - Structured Streaming versions of the counting and
  cell-store jobs.
"""

__version__ = "0.1.0"
