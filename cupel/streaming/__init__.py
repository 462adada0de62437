"""Structured Streaming versions of the warehouse jobs, for sources that deliver continuously.

Order lines can arrive months late and contain outlier dates, so no job uses a watermark: late data is
never dropped, and results do not depend on arrival order, batch boundaries or restarts.
"""
