"""Incremental table loads. Each batch is idempotent and applied in a single commit."""
