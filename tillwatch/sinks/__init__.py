"""Writers for day-partitioned JSON, report folders and versioned tables."""
