"""Structured Streaming jobs that incrementally update tables as files, changes and requests arrive.

Late data is never dropped, so no job uses a watermark, and results do not depend on arrival order or batch boundaries.
"""
