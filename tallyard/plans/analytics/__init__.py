"""Repair-shop business analytics, computed from task records without join fan-out."""
