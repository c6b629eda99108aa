"""Column expressions: payload field extraction, guarded ratios and labels."""
