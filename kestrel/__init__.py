"""kestrel: page-view analytics, keyed stream averages and match outcome
prediction, written as Spark DataFrame, Structured Streaming and MLlib jobs.

Layout:

* ``kestrel.functions`` – reusable Column expressions (strict number parsing,
  title-term normalisation, text rendering).
* ``kestrel.sources`` – readers and writers for the raw tables, broker topics,
  the snapshot CSV export and the prediction store.
* ``kestrel.operators`` – DataFrame-to-DataFrame building blocks.
* ``kestrel.plans`` – whole batch jobs, each taking ``(spark, data_dir)``.
* ``kestrel.streaming`` – Structured Streaming jobs with checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
