"""Fuzzy matching of records that contain typos.

Matches are always found by equality on derived blocking keys, never by comparing all pairs.
"""
