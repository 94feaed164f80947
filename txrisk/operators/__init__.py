"""Reusable DataFrame transformations used to build the jobs, streams and named queries."""
