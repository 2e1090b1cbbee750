"""Column expressions for UTC date arithmetic, file names, strict JSON parsing and payloads."""
