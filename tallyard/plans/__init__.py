"""Jobs, organized into one package per domain.

In each package, the job modules take DataFrames and paths. ``queries`` runs those jobs on a
directory of base tables, and ``sql`` defines the equivalent DuckDB queries for the tests.
"""
