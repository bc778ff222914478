"""parity: a Spark-native engine for reconciling data between two systems.

Given an origin table, a destination table and a declarative column mapping,
parity normalises both sides (renames, boolean coercion, id translation
through a lookup table, prefix stripping), joins them on their keys and labels
every row MATCH, MISMATCH, MISSING_IN_DEST or EXTRA_IN_DEST.  Every step is a
DataFrame transformation, so the same job runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
