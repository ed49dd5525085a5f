"""postlens: batch and streaming analytics over blog posts on Apache Spark.

Every job is a chain of DataFrame operations, so the same code runs on a laptop
session and on a cluster. Subpackages:

* ``functions`` – column expressions (publish-time parsing, counter coercion,
  id-list flattening, word tokens).
* ``sources`` – the post schema, JSON Lines and text readers and writers, and the
  partitioned Parquet table.
* ``operators`` – DataFrame-to-DataFrame analyses.
* ``plans`` – end-to-end jobs and one ready-made query per report.
* ``streaming`` – Structured Streaming versions of the loads and counters.
"""

__version__ = "0.1.0"
