"""Column expressions: JSON parsing, flattening, encoding, time and size helpers."""
