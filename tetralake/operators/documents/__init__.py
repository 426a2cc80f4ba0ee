"""Operators that extract markdown, tables, summaries and financials from files and scans."""
