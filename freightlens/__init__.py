"""Freight booking analytics on Spark.

Landed booking records are cleaned into a typed silver table, rolled up into
volume and quality marts, served as keyed tables, mined for defect categories
and used to train a model that flags bookings likely to need correction.
Every job is a plain ``DataFrame -> DataFrame`` function; I/O sits at the edges
in :mod:`freightlens.sources` and :mod:`freightlens.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
