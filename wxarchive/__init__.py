"""Spark jobs over a daily weather-station archive.

The package reads the archive in its delivery shapes (yearly observation files and
fixed-width station, inventory, country and state lists), builds an enriched station
table, and answers station-census, data-quality, temperature, rainfall, distance and
wind questions, plus a nearest-neighbour season classifier. Every job is a Spark
DataFrame plan built from built-in expressions.
"""

__version__ = "0.1.0"
