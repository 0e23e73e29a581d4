"""Data quality checks for the stored order and alert histories."""
