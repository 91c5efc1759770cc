"""Read, clean and land the repair shops' three source feeds as Parquet."""
