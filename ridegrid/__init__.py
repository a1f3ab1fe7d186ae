"""ridegrid: ride-hailing market analytics on Spark.

Surge pricing, congestion and weather reports over a geohash grid, built as
DataFrame jobs (batch) and Structured Streaming queries over the same
expressions.  Every public operator takes and returns DataFrames; nothing is
collected to the driver.
"""

__version__ = "0.1.0"
