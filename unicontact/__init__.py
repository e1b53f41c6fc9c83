"""Contact consolidation on Spark.

Three vendor feeds of business contacts (crm, acme and rapid) arrive as raw
text.  This package loads them into typed staging tables, keeps the latest
of each rapid duplicate, links records that describe the same person by exact
matching rules, chooses field values by source priority, fills company
attributes from colleagues' records, merges the remaining duplicates and
numbers the result.  Every step is a ``DataFrame -> DataFrame`` function made
of built-in Spark expressions, so the work is planned by Catalyst and spread
over the cluster.
"""

from unicontact.presets import COLLATED, COMPAT, CORRECTED, Preset

__all__ = ["COMPAT", "CORRECTED", "COLLATED", "Preset"]
