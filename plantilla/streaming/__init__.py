"""Structured Streaming jobs.  Each start function returns a running
``StreamingQuery``; progress is checkpointed, and every micro-batch writes only
its own partitions, so a replayed micro-batch changes nothing."""
