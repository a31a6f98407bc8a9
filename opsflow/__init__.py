"""opsflow: IT-operations data jobs on Spark.

Subpackages: ``functions`` (Column expressions), ``operators`` (DataFrame
building blocks), ``sources`` and ``sinks`` (reading and writing),
``plans`` (end-to-end pipelines), ``streaming`` (Structured Streaming jobs)
and ``jobs`` (``job(spark, root)`` entry points over a folder of tables).
"""

__version__ = "0.1.0"
