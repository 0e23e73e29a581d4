"""PySpark analytics for a shop's order and risk-alert histories."""

__version__ = "0.1.0"
