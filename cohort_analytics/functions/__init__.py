"""Column expressions shared by the operators: numbers, labels and bands."""
