"""tillroll: retail feed cleansing, quality checks and analytics on Spark.

The library reads four raw retail feeds (customers, products, purchases and
invoice lines), consolidates and deduplicates them, checks them for missing
values, price anomalies and broken references, publishes clean typed tables and
answers business questions over them.  Every step is a function from
DataFrames to DataFrames, so Catalyst plans the whole job at once.
"""

__version__ = "0.1.0"
