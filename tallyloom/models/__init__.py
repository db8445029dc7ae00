"""Models fitted independently to each daily time series.

Spark builds, prepares, partitions and scores the series. Only model fitting runs in NumPy, one series
at a time. A series has at most one row per calendar day, regardless of order volume.
"""
