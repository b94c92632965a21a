"""Column expressions for rates, text, URLs and dates, plus an HTML parsing helper."""
