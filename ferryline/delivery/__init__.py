"""Destination connectors: the only code that calls systems outside Spark."""
