"""Reusable DataFrame operators: ranking, deduplication, joins, graphs and learning."""
