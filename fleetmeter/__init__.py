"""Taxi fleet analytics on Apache Spark: earnings, overwork and holiday demand from raw trip records."""
