"""Queries and jobs over externally supplied CSV sheets of hero and matchup statistics."""
