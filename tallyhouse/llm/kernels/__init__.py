"""Numerical kernels that the operators run on each partition."""
