"""Structured Streaming services: the converter, the exporter and live monitors."""
