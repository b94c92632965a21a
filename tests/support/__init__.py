"""Shared test data, assertion helpers and brute-force reference implementations of the jobs."""
