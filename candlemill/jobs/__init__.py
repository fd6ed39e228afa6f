"""Batch jobs that run operators and write their output and reports."""
