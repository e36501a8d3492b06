"""Batch jobs that incrementally update stored tables from the change feed and incoming files."""
