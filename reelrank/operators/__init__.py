"""Operators Spark lacks as one call, built from DataFrame plans and Arrow-batched kernels."""
