"""Spark jobs for a jewellery web shop's clickstream: clean and profile the raw
event log, extract the product catalog from crawled sitemaps and pages, build a
star schema of dimensions and facts, and report revenue.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans it and Tungsten runs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
