"""Batch jobs that read and write files and tables."""
