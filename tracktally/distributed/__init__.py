"""Skew-resistant joins, window operations and quantiles."""
