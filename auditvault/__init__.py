"""auditvault: run auditing and Data Vault history for data pipelines, on Spark.

The library counts the rows each pipeline run writes, profiles columns, runs
data checks, and loads the resulting audit log into an insert-only Data Vault
(three hubs, one link, two satellites) with repeatable incremental loads and
point-in-time reads.  Every transformation is a function from DataFrames to a
DataFrame built from native Spark expressions; only the store writes.
"""

from auditvault.context import RunContext

__all__ = ["RunContext"]
__version__ = "0.1.0"
