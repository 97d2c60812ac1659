"""Column expressions: calendar parts, message decoding and encoding, tokens."""
