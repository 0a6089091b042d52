"""refsync: stage, review and publish reference-data layers and account records on Spark.

Every job is a function from DataFrames to DataFrames, expressed with the DataFrame API so
that Catalyst plans it (pushdown, pruning, partial aggregation, adaptive joins). Only the
``sinks`` module, the ``plans`` jobs that publish, and ``streaming`` write anything.
"""

__all__ = ["session", "schema"]
