"""Individual pipeline steps, each runnable on a directory of source tables.

Use them to inspect a step's output or benchmark it in isolation from the rest of its job.
"""
