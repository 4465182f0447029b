"""Readers and writers: dump folders, register files, exports and stored tables."""
