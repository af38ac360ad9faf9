"""Structured Streaming jobs that process data incrementally and can be safely restarted at any point.

Each job returns a stream writer with its checkpoint set. ``run_available_now`` processes the available data;
``.trigger(processingTime=...).start()`` keeps it running.
"""
