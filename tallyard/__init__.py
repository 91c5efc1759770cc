"""Turn messy business files into warehouse tables and reports on Spark."""

__version__ = "0.1.0"
