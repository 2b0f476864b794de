"""Streaming jobs. Each resumes from its checkpoint, and its result is independent of micro-batch boundaries.

Each is a `roadbook.streaming.runtime.LiveTable`, which can process the backlog and stop, run continuously, or
just be read. A ``.sql`` file next to a job holds the DuckDB reference query used to test its final result.
"""
