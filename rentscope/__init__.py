"""rentscope: a Spark-native analytics engine for scraped rental listings.

The package cleans nested scrape items, keeps a keyed listing store up to
date, enriches listings with spatial layers and a hexagon grid, profiles the
data, cleans and compares description vectors, and fits price models. Every
job is a DataFrame plan; Python runs on workers only where a vector block or a
network step needs numpy.
"""

__all__ = ["session"]
