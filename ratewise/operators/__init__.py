"""Reusable time-series operators, each ``DataFrame -> DataFrame``.

Operators take column names and a list of series keys, so one call serves
one series (``keys=()``) or millions of them.
"""
