"""Batch jobs that read their inputs, run the operators and write to an output folder."""
