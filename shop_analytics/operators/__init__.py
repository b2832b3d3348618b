"""Reusable table operators: dated events, lookups, sorts, de-duplication, top-k."""
