"""Structured Streaming jobs.

Events can arrive days late and with clock skew, so no job sets a watermark or drops late data.
Results are independent of arrival order, batch size and restarts.
"""
