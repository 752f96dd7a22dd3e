"""Structured Streaming jobs: index upkeep, deletion tracking, receipt alerts, field validation."""
