"""Behavioural signals from per-user order and alert sequences. Hot users are processed in full."""
