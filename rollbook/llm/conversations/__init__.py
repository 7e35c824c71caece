"""Validating chat logs and finding the minimum-cost edits that make their roles alternate."""
