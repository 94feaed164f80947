"""Readers and parsers for payment tables, CSV deliveries and JSON scoring requests."""
