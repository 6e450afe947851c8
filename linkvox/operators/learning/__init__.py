"""Model training on neighbourhood vectors.

Vectors are hundreds to thousands of times larger than their source scans, too large to cache for an
iterative optimizer. Each model is therefore fitted from sums that Spark aggregates over all records
in one or a few passes, with the vectors re-extracted from the tiles on each pass.
"""
