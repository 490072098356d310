"""Batch lakehouse jobs for retail fuel-market data on Spark.

Raw deliveries are loaded in traceable batches, typed and flagged, modelled
into dimensions, facts and marts (seller shares, market concentration, price
statistics, survey coverage, reconciliation between sources) and checked
with quality rules and column profiles.
"""

from fuellake.config import Settings

__all__ = ["Settings"]
