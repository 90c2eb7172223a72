"""Streaming jobs that incrementally update output tables.

No job uses a watermark, so late data is never dropped and results do not depend on arrival order,
micro-batch boundaries or restarts.
"""
