"""Joins, windows and graph algorithms that tolerate heavy key skew."""
