"""Column expressions for lenient parsing, UTC date arithmetic and numerically safe statistics."""
