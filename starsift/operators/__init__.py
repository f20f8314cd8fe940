"""Reusable DataFrame -> DataFrame operators (dedupe, ranking, quantiles, statistics, history)."""
