"""Reusable DataFrame operators: windows, rankings, sequence patterns, sketches."""
