"""Column expressions and executor-side NumPy helpers."""
