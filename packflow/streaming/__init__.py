"""Structured Streaming jobs.

Each job watches a directory, updates warehouse tables and returns its main table. By default, a job
stops after processing all available files, and the next call resumes from there. Set ``every`` to a
trigger interval such as ``"30 seconds"`` to keep it running. Set ``batch_files`` to split a large
backlog into smaller micro-batches.
"""
