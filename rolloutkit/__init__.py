"""rolloutkit: software-update rollout analytics and bulk state changes on Spark.

Campaigns roll an update out to the devices of a fleet. This package holds the
data work of such a service as Spark DataFrame jobs that run for every campaign
and device at once: audience expansion, rollout waves, reduction of device
events into per-device state, retry-aware statistics, failure reports, search,
bulk commands and change feeds.

Layout:
    sources    typed reads of the state tables, request and message ingestion,
               document and CSV exports
    functions  column expressions shared by the operators
    operators  the jobs themselves, DataFrames in and DataFrames out
    plans      one function per named query, taking (spark, table_root)
    streaming  Structured Streaming entry points over the message topics
"""

__version__ = "0.1.0"
