"""Ferryline: sync warehouse changes to a CRM with Spark and track their delivery status."""

__version__ = "0.1.0"
