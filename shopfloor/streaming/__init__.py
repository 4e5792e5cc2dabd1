"""Streaming and incremental versions of the customer and store jobs."""
