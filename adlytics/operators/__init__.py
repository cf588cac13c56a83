"""Reusable DataFrame operators: metrics, device ids, taggers, geo lookups, graphs."""
