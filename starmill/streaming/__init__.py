"""Streaming versions of the loads. Late data is never dropped, and rows are loaded exactly once across restarts."""
