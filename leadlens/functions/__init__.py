"""Column expressions and related Arrow helpers."""
