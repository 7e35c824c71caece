"""Utilities that keep joins, windows and graph algorithms parallel under data skew."""
