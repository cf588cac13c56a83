"""adlytics: Spark jobs over real-time-bidding ad logs.

Ingest raw log lines into a typed table, report funnel and spend metrics,
tag devices into weighted profiles, resolve device identities with connected
components, and enrich events with business areas from geocoding replies.
"""

__version__ = "0.1.0"
