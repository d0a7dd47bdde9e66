"""Reusable DataFrame operators: latest row per key, runs of consecutive
periods, as-of lookups, data-quality checks and approximate statistics."""
