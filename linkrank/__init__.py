"""linkrank: rank the pages of large link graphs with Spark DataFrames.

The package turns dumps of link triples into edge tables, profiles the
graph, scores every page with a damped random-surfer iteration and produces
leaderboards, comparisons and exports.  Every step is a Spark job over
DataFrames; only per-round scalars reach the driver.
"""

__version__ = "0.1.0"
