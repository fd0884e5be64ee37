"""Reusable DataFrame operators: keyed writes, ids, stretches, checks, joins."""
