"""paymatch: order and payment reconciliation on Spark.

Lands raw marketplace extracts as typed Parquet, models them into staging
tables, dimensions and per-order rollups, and compares what was paid for each
order with what its item lines were worth. Around that core sit declarative
data-quality checks, reporting queries, coherent sampling, incremental merges
and a streaming variant of the mart. Every job is a composition of DataFrame
operations, so Catalyst plans it and the cluster scales it.
"""

__version__ = "0.1.0"
