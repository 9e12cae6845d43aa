"""Incremental run summaries over a stream of sample lines."""
