"""Queries and jobs over the archive of parsed matches and decks."""
