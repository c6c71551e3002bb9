"""Readers and writers: nested JSON snapshots, delimited text, file manifests, sinks and file moves."""
