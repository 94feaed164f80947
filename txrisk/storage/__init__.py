"""File system access, intermediate results and output tables for restartable jobs."""
