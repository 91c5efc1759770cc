"""Readers for Parquet source tables and raw text, XLSX, JSON, XML, Avro and CSV files."""
