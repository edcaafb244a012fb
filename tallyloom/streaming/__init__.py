"""Structured Streaming jobs over the raw feeds.

Late data is never dropped, so no job sets a watermark. Each job keeps its checkpoint and output
under one root and can be restarted without losing or duplicating records.
"""
