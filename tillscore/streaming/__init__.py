"""Structured Streaming jobs that incrementally update stored results as exports arrive.

Each job takes its input streams and a directory for its checkpoint and tables, processes all
available data, and returns. The next run resumes from the checkpoint. Exports can arrive weeks late
and must still be included, so no job uses a watermark.
"""
