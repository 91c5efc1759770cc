"""Test data builders, and reference readers that share no code with the package under test."""
