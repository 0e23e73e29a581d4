"""Metrics, rankings and the underlying case list for the batch report."""
