"""Column expressions: parsing exported text, missing-key tests, UTC date helpers, money rounding."""
