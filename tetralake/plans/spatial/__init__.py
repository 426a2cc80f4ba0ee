"""Queries over points, lines and zones."""
