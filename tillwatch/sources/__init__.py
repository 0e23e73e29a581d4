"""Readers for typed history tables, day-partitioned JSON and file tables."""
