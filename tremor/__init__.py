"""tremor: seismic event feed analytics on Spark.

Fetches GeoJSON earthquake features in time slices, publishes them as keyed
messages, parses and flattens them into a typed 30-column event table, and
builds tsunami reports, map summaries, catalog merges and run metrics.  Every
operator is a DataFrame -> DataFrame function, so the same code serves batch
jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
