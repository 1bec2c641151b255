"""Column expressions: trade validation, calendar fields, code decoding and bands."""
