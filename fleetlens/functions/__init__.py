"""Reusable Column expressions: rounding, text parsing, units and time."""
