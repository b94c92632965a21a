"""Operators that preprocess text for language model training.

Unless its docstring says otherwise, a document operator reads the ``doc_id`` and ``text`` columns and

- treats null text as an empty string, and never truncates text;
- decodes invalid UTF-8 as the replacement character U+FFFD, unless it operates on raw bytes;
- treats a null or duplicate ``doc_id`` like any other id, and produces a separate result for each row;
- ignores all other columns regardless of name, or passes them through unchanged if it returns documents;
- returns an empty DataFrame with the usual schema for empty input.

Nothing else in the library imports this package.
"""
