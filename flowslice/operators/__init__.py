"""Reusable DataFrame operators for change logs, periods and graphs.

The operators are independent of flows and cells, and are all designed to handle heavily
skewed keys.
"""
