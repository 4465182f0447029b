"""Batch jobs that take paths, run to completion and write exports or stored tables."""
