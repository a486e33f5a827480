"""Data sources and sinks: tables, topics, rule files and output directories."""
