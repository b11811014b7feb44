"""Structured Streaming versions of the page-verdict, current-application and council-activity flows.

Each stream runs with a checkpoint under the session's checkpoint folder, so
a stopped stream resumes where it left off.  Per-batch outputs are written to
a folder named after the batch id with overwrite, so a batch replayed after a
failure replaces its own earlier output instead of adding to it.
"""
