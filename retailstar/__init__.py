"""retailstar: a Spark-native ETL and analytics library for a retail store chain.

It snapshots operational tables into a CSV landing layer, normalizes them into
typed Parquet tables, and consolidates them into a sales star schema (one fact
and four dimensions), then answers reporting, data-quality and mining questions
over those tables with DataFrame plans that Catalyst optimizes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
