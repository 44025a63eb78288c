"""Column-level helpers: rounding, scalar formulas and geodesy."""
