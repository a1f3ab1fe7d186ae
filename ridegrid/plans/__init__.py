"""End-to-end jobs over a folder of input tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet``, writes what it must keep (history tables,
quarantine, exports) under the session's output root, and returns the result
as a lazy DataFrame.
"""
