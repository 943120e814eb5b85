"""Queries over the project's tables: each takes (spark, root) where ``root`` is the
folder holding the tables, and returns a DataFrame."""
