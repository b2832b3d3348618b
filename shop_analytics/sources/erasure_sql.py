"""DuckDB statement of the log without its first user."""

USER_ERASURE = """
WITH k AS (SELECT translate(min(user_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS erased FROM shop_log)
SELECT l.* FROM shop_log l, k
WHERE translate(user_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IS DISTINCT FROM erased OR user_id IS NULL
"""
