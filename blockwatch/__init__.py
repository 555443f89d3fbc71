"""blockwatch: incident analytics on Spark.

Clean raw victim records, repair and reproject their locations, label each point with the
administrative areas containing it and its nearest street block, link incidents to court cases,
extract running totals from stored statistics pages into a guarded daily ledger, check data
quality, and publish GeoJSON by year. Every operator is a function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
