"""Sync inputs: table schemas, input readers and user configuration."""
