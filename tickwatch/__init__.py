"""tickwatch: market-tick ingestion and threshold alerting on Apache Spark.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch replay and Structured
Streaming micro-batches. Only ``sources``, the store writers and the jobs do I/O.
"""

__version__ = "0.1.0"
