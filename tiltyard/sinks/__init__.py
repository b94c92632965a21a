"""Data sinks: export formats, keyed tables and the shared scratch directory."""
