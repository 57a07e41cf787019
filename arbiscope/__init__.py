"""arbiscope: cross-market price comparison on Spark.

Reads landed marketplace feeds (a semicolon dump, JSON inventories, JSON
envelopes, stored HTML pages and currency snapshots), normalizes them into
ruble-priced listings, and finds for every item the most profitable way to buy
at a shop and sell at an exchanger. Every operator is a DataFrame transformation
so that Catalyst and AQE plan the work across the cluster.
"""

__version__ = "0.1.0"
