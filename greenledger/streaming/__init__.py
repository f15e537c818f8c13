"""Structured Streaming jobs: incremental bronze, silver upserts and a continuously maintained rollup."""
