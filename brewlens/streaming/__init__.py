"""Structured Streaming jobs over POS rows as they arrive."""
