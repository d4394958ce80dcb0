"""Column expressions, Arrow conversions and the NumPy kernels run inside tasks."""
