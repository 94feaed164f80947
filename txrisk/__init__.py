"""Profile payment tables, derive risk labels, train classifiers and score payments on Spark."""

__version__ = "0.1.0"
