"""Scheduled jobs: whole runs of the feed and the (spark, source_dir) entry points."""
