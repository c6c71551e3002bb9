"""Structured Streaming jobs (telemetry, deliveries, lake drops, fact lines) and their exactly-once sinks."""
