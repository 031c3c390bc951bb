"""reviewlake: product-review analytics on Spark.

Reads raw review rows, cleans them with two rule sets (one for the verified
rollups, one for the serving tables), builds per-product, per-customer,
monthly and daily aggregates, stores them laid out for their lookups, and
answers lookups and rankings, in batch and as Structured Streaming jobs.
Every operator is a function from DataFrames to DataFrames built on Spark's
own expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
