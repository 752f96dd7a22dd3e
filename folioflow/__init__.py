"""folioflow: a Spark-native feed that turns sharded bibliographic tables into search-index documents.

The library is a set of DataFrame-in, DataFrame-out operators (``folioflow.operators``), column
functions (``folioflow.functions``), table readers and versioned state tables (``folioflow.sources``),
scheduled jobs (``folioflow.plans``) and Structured Streaming jobs (``folioflow.streaming``).
"""

KEY = ["shard_id", "item_id"]

__all__ = ["KEY"]
