"""Click-stream analytics on Spark: ingest, rollups, dashboards and segment models."""

__version__ = "0.1.0"
