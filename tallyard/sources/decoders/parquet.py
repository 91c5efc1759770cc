"""Read the schema from a Parquet file's footer."""

from typing import BinaryIO

import pyarrow.parquet as pq


def layout_of(file: BinaryIO) -> str:
    """Return a signature of the column paths and types. Files that share it can be read together."""
    columns = pq.ParquetFile(file).schema
    return "\n".join(f"{c.path} {c.physical_type} {c.logical_type}" for c in columns)
