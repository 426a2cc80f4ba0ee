"""Retrieve context for requests and generate replies from it."""
