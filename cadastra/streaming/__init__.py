"""Structured Streaming jobs: file-stream ingest, running counts and upserts.

All three record progress in a checkpoint folder, so a stopped query resumes
where it left off without losing or repeating input.
"""
