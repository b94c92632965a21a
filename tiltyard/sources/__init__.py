"""Data sources: input tables, raw text files and the live site."""
