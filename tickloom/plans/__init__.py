"""Predefined queries: each takes a session and a directory of input tables and returns a DataFrame.

Queries that write tables use a new warehouse under the session's shared directory. To persist the
tables or use different parameters, call the underlying jobs and operators directly.
"""
