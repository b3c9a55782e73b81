"""millrace: a Spark-native sales lakehouse and ingest-operations library.

Raw extracts land as Parquet, are refined into clean silver tables and gold
reporting aggregates, and the records of the ingest service (provenance
events, queue status, heartbeats, request and application logs) are turned
into operational reports.  Everything is expressed with the DataFrame and
Structured Streaming APIs so that Catalyst plans the work.
"""

__version__ = "0.1.0"
