"""Traces, evaluation datasets, scorers and assessment reports."""
