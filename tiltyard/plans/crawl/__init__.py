"""Queries and jobs over crawled pages and lists of tournament links."""
