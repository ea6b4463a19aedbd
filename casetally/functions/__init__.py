"""Column expressions shared by the operators: label repair, formatting, names."""
