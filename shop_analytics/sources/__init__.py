"""Readers and writers: shop tables, raw logs, CSV files and report tables."""
