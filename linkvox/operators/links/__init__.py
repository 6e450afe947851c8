"""Link analysis: graph construction from raw pages, ranking and structural analysis.

Most operators take a *link list*: an edge list of `(src, dst)` page names. A row with one null endpoint
records only that the other page exists.
"""
