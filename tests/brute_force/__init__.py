"""Slow, pure-Python reference implementations. Each function is named after its job and takes a ``Dataset``."""
