"""Reusable DataFrame operators: null-safe joins, top-per-key, fills, group totals, reshaping."""
