"""Column expressions: tokenisers, time conversions and text rendering."""
