"""Reusable DataFrame operators: scans, keys, constraints, mutations, changes."""
