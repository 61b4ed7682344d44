"""Structured Streaming jobs: running counts, hourly windows closed after a
lateness allowance, a continuously updated cell store, and incremental loads.

Progress lives in a checkpoint folder, so a stopped job resumes exactly
where it stopped. Sinks are idempotent per micro-batch (a batch replayed
after a failure rewrites the same output instead of adding to it).
"""
