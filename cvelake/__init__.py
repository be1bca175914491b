"""cvelake: vulnerability records and their revision history as Spark jobs.

The package turns CVE JSON 5.x documents and the commit history of a record
repository into relational tables, a log of exploitation status changes,
lifecycle milestones and a searchable, shardable catalog, all as DataFrame
operations that partition and shuffle on Spark.
"""

__version__ = "0.1.0"
