"""Batch and streaming Spark jobs for proximity advertising and subscriber notifications."""
