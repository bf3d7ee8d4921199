"""orderlake: batch and streaming jobs for an order and courier-chat lake, built on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``orderlake.operators``), column
expressions (``orderlake.functions``), readers (``orderlake.sources``), table writers
(``orderlake.sinks``), end-to-end jobs (``orderlake.plans``), streaming jobs
(``orderlake.streaming``) and MLlib models (``orderlake.models``). The caller owns the
``SparkSession``; every path is an argument.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "models"]
