"""tidemark: modelling of web-analytics event exports on Spark.

Reads a nested, date-sharded event export, keys and types every event, unnests and pivots its
parameters, and keeps day-partitioned event and session tables current by full, incremental or
streaming refresh, with data-quality and freshness checks.
"""

__version__ = "0.1.0"
