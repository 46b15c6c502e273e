"""Column conversions: narrowing, parsing, dates, timestamps and cutting text."""
