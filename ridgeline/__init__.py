"""ridgeline: batch analytics on Spark for taxi trips, product reviews and benchmark runs.

The library turns raw, dirty trip and review files into cleaned, enriched KPI tables,
reconciles two result sets within a tolerance, consolidates JSON run logs and compares
groups of latency measurements with means, quantiles, intervals and t-tests.

Every function takes or returns DataFrames and leaves the physical plan to Spark:
no rows are collected to the driver and no Python runs per row.
"""

__version__ = "0.1.0"
