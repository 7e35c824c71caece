"""Readers that load stored tables, spreadsheets, CSV folders and email as the library's input tables."""
