"""Column expressions shared by the operators (JSON cells, strict numbers, days)."""
