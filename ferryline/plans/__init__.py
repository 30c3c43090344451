"""Restartable batch jobs that chain operators over stored tables."""
