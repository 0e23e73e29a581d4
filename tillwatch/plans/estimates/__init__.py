"""Approximate aggregates from fixed-size sketches, where exact results need a full shuffle."""
