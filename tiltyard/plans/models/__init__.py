"""Queries and jobs that fit a model to the archive."""
