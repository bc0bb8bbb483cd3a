"""A manga catalogue warehouse on Apache Spark.

Captured API pages are landed as raw JSON documents, staged into typed tables and joined into a
reporting table. Change feeds, paginated reads, data quality checks, reports and log analytics are
built on top.
"""

__version__ = "0.1.0"
