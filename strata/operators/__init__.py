"""Reusable DataFrame operators: ranking, splits, metrics, ROC area, dedup."""
