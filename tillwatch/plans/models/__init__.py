"""Thresholds, scores, segments and forecasts fitted on historical data. Runs are deterministic."""
