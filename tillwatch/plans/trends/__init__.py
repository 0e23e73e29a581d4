"""Order and alert trends over time."""
