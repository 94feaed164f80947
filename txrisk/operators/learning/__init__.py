"""Proxy labels, classifiers, their tuning and evaluation, and the model registry."""
