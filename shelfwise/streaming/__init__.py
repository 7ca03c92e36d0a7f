"""Structured Streaming versions of the arrival-driven loads.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off: files or rows already processed are not processed
again and none are skipped. File sinks are exactly-once through their commit
log; ``foreachBatch`` sinks are written so that replaying a micro-batch gives
the same result (each batch overwrites what it owns).

Jobs run with ``trigger(availableNow=True)``: they process everything that has
arrived, in arrival order, and stop. Scheduling them repeatedly, or switching
to a processing-time trigger, gives a continuously running load.
"""
