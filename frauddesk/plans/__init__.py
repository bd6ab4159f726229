"""Whole jobs: runs of the pipeline, repeated runs, feature selection, and the named queries."""
