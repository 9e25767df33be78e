"""Readers: stored tables, delimited files, ZIP archives and spreadsheets."""
