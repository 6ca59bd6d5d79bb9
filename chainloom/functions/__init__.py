"""Column expressions for hex word decoding, exact wide integers, UTC time and chain order."""
