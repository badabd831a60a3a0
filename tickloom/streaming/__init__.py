"""Structured Streaming pipelines for unbounded feeds.

Each function starts and returns a query that is checkpointed in the store under `name`. By default the query
processes all available data and stops; with `follow` it keeps running. Restarting resumes from the checkpoint
without losing or duplicating rows. No watermarks are used, so late rows are never dropped.
"""
