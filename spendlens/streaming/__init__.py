"""Structured Streaming jobs that incrementally update stored reports as ledger rows arrive.

Ledger rows can arrive months late and must still be included, so none of these jobs uses a watermark.
Their results do not depend on arrival order, batch boundaries or restarts.
"""
