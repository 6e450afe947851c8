"""End-to-end jobs that read input, write results under an output folder and return the written data.

Jobs never overwrite existing results, so each run of a one-off job needs its own output folder.
"""
