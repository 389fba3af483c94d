"""Streaming jobs that update results incrementally as clicks and model exports arrive.

No job uses a watermark, so late data is never dropped. Results do not depend on micro-batch
boundaries, arrival order or restarts.
"""
