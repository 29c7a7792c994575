"""Stored tables updated incrementally from batches of exports. Batch replay is idempotent."""
