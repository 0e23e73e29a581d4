"""Analyses of alert reasons: their text, co-occurrence and underlying rules."""
