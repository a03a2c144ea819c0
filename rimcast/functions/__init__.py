"""Column expressions and column-name helpers shared by the operators."""
