"""Land message-bus streams of web-server access logs and JSON device events as
Parquet tables, and query them with Spark SQL.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so one function serves a backfill and a live stream.
"""

__all__ = ["schemas", "session"]
