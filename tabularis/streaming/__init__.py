"""Structured Streaming jobs: fitted transforms applied to micro-batches with exactly-once sinks."""
