"""Structured Streaming jobs. Each takes its sources, sinks and checkpoint directory and returns a `StreamJob`."""
